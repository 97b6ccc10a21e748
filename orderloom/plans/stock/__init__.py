"""Demand, stock levels and cost of goods, from stock updates and the warehouse log."""

"""Models trained on orders: risk, shipping cost, demand, segmentation and recommendations."""

-- uses: streaming_fanout_restart
SELECT * FROM streaming_fanout_restart

-- Final result of the streaming listening roll-up: the same rows as the batch roll-up.
SELECT * FROM @usage_rollup@

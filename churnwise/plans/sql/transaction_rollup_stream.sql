-- Final result of the streaming payment roll-up: the same rows as the batch roll-up.
SELECT * FROM @transaction_rollup@

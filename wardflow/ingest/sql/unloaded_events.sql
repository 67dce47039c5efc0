-- The converted events whose files the load ledger lacks.
SELECT * FROM converted_events ANTI JOIN load_ledger USING (filepath)

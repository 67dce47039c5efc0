-- The validated lines of the listed files that the convert ledger lacks.
SELECT *
FROM ${validated_lines}
SEMI JOIN landing_files USING (filepath)
ANTI JOIN convert_ledger USING (filepath)

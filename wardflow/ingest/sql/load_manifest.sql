SELECT filepath AS url, content_length
FROM converted_files
ANTI JOIN load_ledger USING (filepath)
WHERE contains(filepath, '/year=2026/month=04/day=30/')

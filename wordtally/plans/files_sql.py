"""Check SQL (DuckDB) for the file audits that need no decompression."""

from __future__ import annotations

DUPLICATE_FILES_SQL = """
WITH ranked AS (
  SELECT file_id, path, content,
         first_value(file_id) OVER w AS first_file_id, first_value(path) OVER w AS first_path
  FROM text_files WINDOW w AS (PARTITION BY content ORDER BY modified_at, path, file_id)
)
SELECT file_id, path, first_file_id, first_path FROM ranked WHERE file_id <> first_file_id
"""

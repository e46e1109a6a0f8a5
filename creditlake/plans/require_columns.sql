-- DuckDB reference for the job of the same name, over the raw feed registered as credit_applications.
SELECT application_id, branch_id, submitted_at, loaded_at, landing_file,
  A1, A2, A3, A4, A5, A6, A7, A8, A9, A10, A11, A12, A13, A14, A15, A16, officer_note
FROM credit_applications

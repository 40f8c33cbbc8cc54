-- The characters that trimming removes.
SELECT string_agg(chr(code::INT), '') FROM (
    SELECT unnest([9, 10, 11, 12, 13, 32, 133, 160, 5760, 8232, 8233, 8239, 8287, 12288] || range(8192, 8203)) AS code
)

coalesce(
    try(decode(msg_value)),
    -- DuckDB marks invalid bytes with a question mark, so real ones are hidden while those become U+FFFD.
    translate(decode(replace(msg_value::VARCHAR, '?', '\x1A')::BLOB, 'replace'), '?' || chr(26), chr(65533) || '?')
)

SELECT * FROM latest_listed WHERE regexp_matches(lower(object_key), '\.(jpg|jpeg|png)$')

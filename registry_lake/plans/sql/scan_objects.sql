-- The keys under five prefixes.
SELECT key_prefix, object_key, size_bytes
FROM unnest(['', 'documents/partida_', 'linked/', '0000', 'absent/']) AS prefixes (key_prefix)
JOIN bucket_objects ON starts_with(object_key, key_prefix)

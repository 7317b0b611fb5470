-- The keys of the objects that were at most a year old when the snapshot was taken.
SELECT object_key
FROM bucket_objects
WHERE last_modified >= TIMESTAMPTZ '2025-01-01 00:00:00Z' - to_seconds(31536000)

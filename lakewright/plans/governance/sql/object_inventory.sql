SELECT bucket, object_name, content_type, etag, is_dir, last_modified, metadata, owner_id, owner_name, size_bytes,
       storage_class, tags, version_id
FROM bucket_objects
WHERE object_name <> bucket || '-inventory.json'

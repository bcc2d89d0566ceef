SELECT bucket, object_name,
       floor((epoch_us(TIMESTAMP '2025-01-01') - epoch_us(last_modified)) / 86400000000)::BIGINT AS age_days,
       CASE WHEN is_dir THEN 'keep'
            WHEN bucket = 'frames' AND age_days >= 1
              OR bucket = 'digits' AND starts_with(object_name, 'scratch/') AND age_days >= 30
              OR bucket = 'corpus' AND starts_with(object_name, 'web/') AND age_days >= 180 THEN 'expire'
            WHEN age_days >= 90 AND storage_class IS DISTINCT FROM 'COLD' THEN 'transition'
            ELSE 'keep' END AS action,
       CASE WHEN action = 'transition' THEN 'COLD' END AS target_class, size_bytes
FROM bucket_objects

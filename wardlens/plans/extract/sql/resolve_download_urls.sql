WITH documents AS (
    SELECT dataset_id, TRY_CAST(metadata_json AS JSON) -> '$.distribution[0].data.downloadURL' AS url
    FROM catalog_documents
)
SELECT dataset_id, if(json_type(url) = 'VARCHAR', url ->> '$', NULL) AS download_url
FROM documents

-- Every ward that a segment names.
SELECT 'LV_WARD' AS vocabulary_id, um AS source_code, 'Unité ' || um AS source_label
FROM rum
GROUP BY um

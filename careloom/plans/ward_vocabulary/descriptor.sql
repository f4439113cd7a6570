-- The site's own vocabulary of wards.
SELECT *
FROM VALUES ('LV_WARD', 'Local vocabulary : ward', 'Local vocabulary', 'v1')
    AS descriptor (vocabulary_id, vocabulary_name, vocabulary_reference, vocabulary_version)

SELECT
    uid,
    nullif(class_emb_0, 'NaN'::DOUBLE) AS class_emb_0,
    nullif(class_emb_1, 'NaN'::DOUBLE) AS class_emb_1,
    nullif(class_emb_2, 'NaN'::DOUBLE) AS class_emb_2,
    nullif(class_emb_3, 'NaN'::DOUBLE) AS class_emb_3,
    nullif(creator_emb_0, 'NaN'::DOUBLE) AS creator_emb_0,
    nullif(creator_emb_1, 'NaN'::DOUBLE) AS creator_emb_1,
    nullif(creator_emb_2, 'NaN'::DOUBLE) AS creator_emb_2,
    nullif(creator_emb_3, 'NaN'::DOUBLE) AS creator_emb_3,
    nullif(tag_emb_0, 'NaN'::DOUBLE) AS tag_emb_0,
    nullif(tag_emb_1, 'NaN'::DOUBLE) AS tag_emb_1,
    nullif(tag_emb_2, 'NaN'::DOUBLE) AS tag_emb_2,
    nullif(tag_emb_3, 'NaN'::DOUBLE) AS tag_emb_3
FROM user_embeddings

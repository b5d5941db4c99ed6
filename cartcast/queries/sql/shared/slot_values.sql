-- What the models read: the manifest's features as 32-bit floats.
SELECT as_of, user_id, item_id, category_id, slot, feature, value::FLOAT AS value
FROM candidate_values JOIN feature_manifest USING (feature)

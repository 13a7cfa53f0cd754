SELECT
    run_date, parent_asin, title,
    place::INTEGER AS image_position,
    images[place].variant AS image_variant,
    images[place].thumb AS image_thumb,
    images[place].hi_res AS image_hi_res,
    details.brand AS details_brand,
    details.color AS details_color,
    details.color__dup_1 AS details_color__dup_1,
    details.material AS details_material,
    details.size AS details_size,
    details.department AS details_department,
    details.item_weight AS details_item_weight,
    details.item_model_number AS details_item_model_number,
    details.date_first_available AS details_date_first_available,
    to_json(categories)::VARCHAR AS categories_json
FROM (
    SELECT *, unnest(if(len(images) > 0, generate_series(1, len(images)), [NULL])) AS place
    FROM meta_data
)

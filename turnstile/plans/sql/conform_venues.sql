SELECT stadium_id, stadium_name AS venue_name,
    coalesce(
        corrected_capacity,
        CASE WHEN regexp_full_match(v.capacity, ' *[+-]?[0-9]+(\.0+)? *')
            THEN TRY_CAST(trim(v.capacity) AS INTEGER) END,
        r.capacity
    ) AS venue_capacity,
    coalesce(
        CASE WHEN regexp_full_match(v.latitude, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN trim(v.latitude)::DOUBLE END,
            r.latitude
    ) AS venue_lat,
    coalesce(
        CASE WHEN regexp_full_match(v.longitude, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN trim(v.longitude)::DOUBLE END,
            r.longitude
    ) AS venue_lon
FROM stadia AS v LEFT JOIN venue_reference AS r ON r.venue_name = stadium_name

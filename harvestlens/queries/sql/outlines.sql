WITH collections AS (
    SELECT boundary_file_id, json_extract(if(json_valid(geojson), geojson, NULL), '$.features[*]') AS features
    FROM boundary_files
),
listed AS (
    SELECT boundary_file_id, generate_subscripts(features, 1)::INT - 1 AS feature_no, unnest(features) AS feature
    FROM collections
)
SELECT boundary_file_id, feature_no, feature ->> '$.properties.ADM1_EN' AS region_name,
       feature ->> '$.geometry.type' AS geometry_type, feature ->> '$.geometry.coordinates' AS coordinates,
       if(geometry_type = 'Polygon', len(json_extract(feature, '$.geometry.coordinates[*][*]')),
          len(json_extract(feature, '$.geometry.coordinates[*][*][*]')))::INT AS point_count
FROM listed

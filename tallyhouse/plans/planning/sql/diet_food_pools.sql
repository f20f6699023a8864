WITH diets AS (
    SELECT DISTINCT
           lower(regexp_replace(diet_preference, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$$', '', 'g'))
               AS diet
    FROM dim_users
),
menus AS (
    SELECT diet, ARRAY(
        SELECT food_id FROM dim_foods
        WHERE CASE diet
            WHEN 'vegetarian' THEN (category IN ('meat', 'fish', 'seafood')) IS NOT TRUE
            WHEN 'carnivore' THEN category IN ('meat', 'eggs', 'dairy', 'fish', 'seafood')
            ELSE true END
    ) AS allowed
    FROM diets
)
SELECT diet,
       unnest(if(len(allowed) < 10, ARRAY(SELECT food_id FROM dim_foods), allowed)) AS food_id,
       len(allowed) < 10 AS used_fallback
FROM menus

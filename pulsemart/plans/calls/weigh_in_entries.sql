-- Every weigh-in object of every usable call, numbered within its call.
-- with: usable_calls
WITH lists AS (
    SELECT *, [e FOR e IN json_extract(body, '$.dateWeightList[*]') IF json_type(e) = 'OBJECT'] AS objects
    FROM usable_calls
    WHERE endpoint = 'weigh_ins'
)
SELECT *, coalesce(entry ->> 'weight', entry ->> 'weightValue')::DOUBLE AS given_weight
FROM (SELECT call_id, user_id, calendar_date, generate_subscripts(objects, 1)::INT AS entry_no, unnest(objects) AS entry
      FROM lists)

-- Each request once, with its records, or with null if its body is unusable.
WITH bodies AS (
    SELECT DISTINCT * EXCLUDE (request_body), if(json_valid(request_body), request_body, NULL) AS body
    FROM scoring_requests
)
SELECT * EXCLUDE (body),
       if(json_type(body, '$.instances') = 'ARRAY'
              AND list_has_all(['OBJECT'], json_type(body, '$.instances[*]')),
          json_extract(body, '$.instances[*]'), NULL) AS instances
FROM bodies

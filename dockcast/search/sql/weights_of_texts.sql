-- Expects the relation texts (id, text).
SELECT id, slot, count(*) / sqrt(sum(count(*) * count(*)) OVER (PARTITION BY id)) AS weight
FROM (
    SELECT id, (('0x' || md5(token)[:12])::BIGINT % 1024)::INT AS slot
    FROM (SELECT id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS token FROM texts)
)
GROUP BY id, slot

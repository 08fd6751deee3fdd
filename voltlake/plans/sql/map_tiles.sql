SELECT zoom::INT AS zoom,
       least(greatest(floor(2 ** zoom * (longitude + 180) / 360), 0), 2 ** zoom - 1)::INT AS x,
       least(greatest(floor(2 ** zoom * (1 - asinh(tan(radians(latitude))) / pi()) / 2), 0), 2 ** zoom - 1)::INT AS y,
       count(*) AS n_sites, sum(n_connections)::BIGINT AS n_connections,
       avg(latitude) AS latitude, avg(longitude) AS longitude
FROM (SELECT *, unnest(range(9)) AS zoom FROM panels WHERE abs(latitude) <= 90 AND abs(longitude) <= 180)
GROUP BY 1, 2, 3

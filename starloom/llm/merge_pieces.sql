-- Byte-pair encoding of distinct pieces. Tables: letters (piece, place, token) with the bytes of every
-- piece as tokens, merges (one, two, token, plain) with every pair that forms a token. Each step contracts,
-- in every piece, the leftmost pair of least rank; a plain token never makes a pair of lesser rank, so its
-- other occurrences in the piece are contracted in the same step. A piece stays at its last step.
WITH RECURSIVE step AS (
    SELECT 0 AS round, piece, place, token FROM letters
  UNION ALL (
    WITH row AS MATERIALIZED (
        SELECT round, piece, token, row_number() OVER () AS place,
               CASE WHEN lead(piece) OVER () = piece THEN lead(token) OVER () END AS following
        FROM (SELECT * FROM step ORDER BY piece, place)
    ), pair AS MATERIALIZED (
        SELECT piece, place, merges.token, plain
        FROM row JOIN merges ON one = row.token AND two = following
    ), least AS MATERIALIZED (
        SELECT piece, min(token) AS token FROM pair GROUP BY piece
    ), hit AS (
        SELECT piece, place, token, plain, row_number() OVER (PARTITION BY piece ORDER BY place) AS nth
        FROM pair SEMI JOIN least USING (piece, token)
    ), chosen AS MATERIALIZED (
        SELECT place, token FROM hit
        QUALIFY CASE WHEN plain THEN row_number() OVER (PARTITION BY piece, place - nth ORDER BY place) % 2 = 1 ELSE nth = 1 END
    )
    SELECT round + 1, row.piece, row.place, coalesce(chosen.token, row.token)
    FROM row SEMI JOIN least ON row.piece = least.piece
    LEFT JOIN chosen ON row.place = chosen.place
    ANTI JOIN chosen AS gone ON row.place = gone.place + 1
  )
), last AS (
    SELECT piece, max(round) AS round FROM step GROUP BY piece
)
SELECT piece, token FROM step SEMI JOIN last USING (piece, round) ORDER BY piece, place

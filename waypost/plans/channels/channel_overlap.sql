WITH sized AS (SELECT *, count(*) OVER (PARTITION BY channel_id) AS size FROM memberships),
pairs AS (
    SELECT a.channel_id, b.channel_id AS other_channel, count(*) AS shared_members,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM sized AS a JOIN sized AS b ON a.user_id = b.user_id AND a.channel_id <> b.channel_id
    GROUP BY a.channel_id, b.channel_id, a.size, b.size
    HAVING count(*) >= 2
)
SELECT channel_id,
       (row_number() OVER (PARTITION BY channel_id ORDER BY jaccard DESC, shared_members DESC, other_channel))::INT AS rank,
       other_channel, shared_members, jaccard
FROM pairs
QUALIFY rank <= 10

-- The 100 authors with most songs; ties to the smaller author, NULL first.
WITH counts AS (
    SELECT s.song_author, count(s.song_name) AS song_count
    FROM playlist_songs s JOIN playlists p ON p.id = s.gedan_id
    GROUP BY s.song_author
)
SELECT CAST(row_number() OVER (ORDER BY song_count DESC, song_author COLLATE C ASC NULLS FIRST) AS INTEGER) AS rank,
       song_author, song_count
FROM counts
ORDER BY song_count DESC, song_author COLLATE C ASC NULLS FIRST
LIMIT 100

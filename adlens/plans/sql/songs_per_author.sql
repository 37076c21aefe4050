-- Non-NULL song names per exact author over entries of existing playlists.
SELECT s.song_author, count(s.song_name) AS song_count
FROM playlist_songs s JOIN playlists p ON p.id = s.gedan_id
GROUP BY s.song_author

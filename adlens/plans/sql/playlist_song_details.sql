-- Song entries of existing playlists with the playlist title, creator and date.
SELECT s.entry_id, s.gedan_id, p.title, p.creator, p.created_at, s.song_author, s.song_name
FROM playlist_songs s JOIN playlists p ON p.id = s.gedan_id

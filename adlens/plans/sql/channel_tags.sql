-- CN plus the ad platform provider, one tag per event.
SELECT sessionid, 'CN' || CAST(adplatformproviderid AS VARCHAR) AS tag, 1 AS weight FROM ad_events

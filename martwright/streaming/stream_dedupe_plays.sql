-- Each different play of the whole stream, once.
SELECT DISTINCT * EXCLUDE (loaded_on) FROM play_facts

-- The ids with a legacy folder.
SELECT partida FROM legacy_folders

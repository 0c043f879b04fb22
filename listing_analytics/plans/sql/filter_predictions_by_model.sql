SELECT * FROM stored_predictions WHERE model = 'O''Lune'

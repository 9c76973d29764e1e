-- Each published forecast's calls.
SELECT game_id, predicted, predicted_argmax, confidence FROM {{called_forecasts}}

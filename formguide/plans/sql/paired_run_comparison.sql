-- Every two model runs, compared on the games that both have scored.
WITH scored AS {{scored_forecasts}}
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS game_count, avg(a.loss) AS log_loss_a, avg(b.loss) AS log_loss_b,
       log_loss_a - log_loss_b AS mean_gap, sqrt(var_samp(a.loss - b.loss) / count(*)) AS gap_std_error,
       count(*) FILTER (a.correct > b.correct) AS only_a_correct, count(*) FILTER (a.correct < b.correct) AS only_b_correct
FROM scored a JOIN scored b ON a.game_id = b.game_id AND a.run_id < b.run_id
GROUP BY a.run_id, b.run_id

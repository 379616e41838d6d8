"""Reference SQL for splits, cold-start coverage, baselines and evaluation operators.

ALS itself has no SQL form; the evaluation operators are checked on the
user-plus-item-mean baseline predictions, whose values SQL states exactly.
"""

from cinerank.sqlcheck import cte_sql

_D = "::DOUBLE"
_USABLE = "prediction IS NOT NULL AND NOT isnan(prediction)"

SPLIT_RATINGS_SQL = cte_sql(["split80"], "SELECT * FROM split80")
SPLIT_SIZES_SQL = cte_sql(
    ["split80"],
    "SELECT count(*) FILTER (WHERE split = 'train') AS train_count, count(*) FILTER (WHERE split = 'test') AS test_count FROM split80",
)
ASSIGN_FOLDS_SQL = cte_sql(
    ["train80"],
    """
SELECT user_id, item_id, rating,
       (('0x' || substr(md5(concat_ws(':', 'fold', 42, user_id, item_id)), 1, 8))::BIGINT % 3)::INTEGER AS fold
FROM train80""",
)
USER_SPLIT_COUNTS_SQL = cte_sql(
    ["split80"],
    """
SELECT user_id, count(*) FILTER (WHERE split = 'train') AS train_count,
       count(*) FILTER (WHERE split = 'test') AS test_count
FROM split80 GROUP BY user_id""",
)
COLD_START_COVERAGE_SQL = cte_sql(
    ["train80", "test80"],
    """
SELECT count(*) AS test_count, count(*) FILTER (WHERE seen) AS scored_count,
       count(*) - count(*) FILTER (WHERE seen) AS dropped_count
FROM (SELECT user_id IN (SELECT user_id FROM train80) AND item_id IN (SELECT item_id FROM train80) AS seen FROM test80)""",
)
BIAS_BASELINE_PREDICTIONS_SQL = cte_sql(["bias_predictions"], "SELECT * FROM bias_predictions")
GLOBAL_MEAN_BASELINE_SQL = cte_sql(
    ["bias_predictions"],
    """
SELECT 'global_mean' AS predictor, count(*) AS n,
       sqrt(avg((rating - (SELECT avg(rating) FROM train80)) * (rating - (SELECT avg(rating) FROM train80)))) AS rmse
FROM test80
UNION ALL
SELECT 'user_item_mean', count(*), sqrt(avg((rating - prediction) * (rating - prediction))) FROM bias_predictions""",
)

_B = f"(SELECT * FROM bias_predictions WHERE {_USABLE})"
REGRESSION_METRICS_SQL = cte_sql(
    ["bias_predictions"],
    f"""
SELECT count(*) AS n, avg((rating - prediction) * (rating - prediction)) AS mse,
       sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse, avg(abs(rating - prediction)) AS mae
FROM {_B}""",
)
LABEL_RELEVANCE_SQL = cte_sql(
    ["bias_predictions"],
    f"""
SELECT user_id, item_id, rating, prediction,
       CASE WHEN rating >= 3.0 THEN 1 ELSE 0 END::INTEGER AS actual,
       CASE WHEN prediction >= 3.0 THEN 1 ELSE 0 END::INTEGER AS predicted
FROM {_B}""",
)
_COUNTS = f"""
SELECT count(*) FILTER (WHERE rating >= 3.0 AND prediction >= 3.0) AS tp,
       count(*) FILTER (WHERE rating < 3.0 AND prediction >= 3.0) AS fp,
       count(*) FILTER (WHERE rating < 3.0 AND prediction < 3.0) AS tn,
       count(*) FILTER (WHERE rating >= 3.0 AND prediction < 3.0) AS fn
FROM {_B}"""
CONFUSION_COUNTS_SQL = cte_sql(["bias_predictions"], _COUNTS)
_PRF = f"""
SELECT coalesce(tp{_D} / NULLIF(tp + fp, 0), 0.0) AS precision,
       coalesce(tp{_D} / NULLIF(tp + fn, 0), 0.0) AS recall
FROM ({_COUNTS})"""
CLASSIFICATION_METRICS_SQL = cte_sql(
    ["bias_predictions"],
    f"SELECT precision, recall, coalesce(2.0{_D} * precision * recall / NULLIF(precision + recall, 0), 0.0) AS f1 FROM ({_PRF})",
)
METRICS_SUMMARY_SQL = cte_sql(
    ["bias_predictions"],
    f"""
SELECT * FROM (
  SELECT 'MSE' AS metric, avg((rating - prediction) * (rating - prediction)) AS value, 'Regression' AS metric_type FROM {_B}
  UNION ALL SELECT 'RMSE', sqrt(avg((rating - prediction) * (rating - prediction))), 'Regression' FROM {_B}
  UNION ALL SELECT 'MAE', avg(abs(rating - prediction)), 'Regression' FROM {_B}
  UNION ALL SELECT 'Precision', precision, 'Classification' FROM ({_PRF})
  UNION ALL SELECT 'Recall', recall, 'Classification' FROM ({_PRF})
  UNION ALL SELECT 'F1 Score', coalesce(2.0{_D} * precision * recall / NULLIF(precision + recall, 0), 0.0), 'Classification' FROM ({_PRF})
)""",
)
CONFUSION_MATRIX_SQL = cte_sql(
    ["bias_predictions"],
    f"""
SELECT 'positive' AS actual, tp AS predicted_positive, fn AS predicted_negative FROM ({_COUNTS})
UNION ALL SELECT 'negative', fp, tn FROM ({_COUNTS})""",
)
BEST_WORST_SPLIT_SQL = cte_sql(
    ["bias_predictions", "bias_predictions70"],
    """
SELECT b.split_ratio AS best_split, b.rmse AS best_rmse, w.split_ratio AS worst_split, w.rmse AS worst_rmse,
       w.rmse - b.rmse AS rmse_gap
FROM (SELECT split_ratio, rmse FROM split_rmse ORDER BY rmse, pos LIMIT 1) b,
     (SELECT split_ratio, rmse FROM split_rmse ORDER BY rmse DESC, pos LIMIT 1) w""",
    extra="""
split_rmse AS (
  SELECT '70/30' AS split_ratio, 1 AS pos, sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse
  FROM bias_predictions70
  UNION ALL
  SELECT '80/20', 2, sqrt(avg((rating - prediction) * (rating - prediction))) FROM bias_predictions
)""",
)

REFERENCE_SQL = {
    "split_ratings": SPLIT_RATINGS_SQL,
    "split_sizes": SPLIT_SIZES_SQL,
    "assign_folds": ASSIGN_FOLDS_SQL,
    "user_split_counts": USER_SPLIT_COUNTS_SQL,
    "cold_start_coverage": COLD_START_COVERAGE_SQL,
    "bias_baseline_predictions": BIAS_BASELINE_PREDICTIONS_SQL,
    "global_mean_baseline": GLOBAL_MEAN_BASELINE_SQL,
    "regression_metrics": REGRESSION_METRICS_SQL,
    "label_relevance": LABEL_RELEVANCE_SQL,
    "confusion_counts": CONFUSION_COUNTS_SQL,
    "classification_metrics": CLASSIFICATION_METRICS_SQL,
    "metrics_summary": METRICS_SUMMARY_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "best_worst_split": BEST_WORST_SPLIT_SQL,
}

"""Run one job from the command line and write its result as Parquet.

    python -m tripcast JOB TABLES_DIR OUT_DIR
    python -m tripcast --list

`import_csv` takes a folder of CSV exports instead and writes the tables themselves:

    python -m tripcast import_csv CSV_DIR TABLES_DIR
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tripcast.plans import boosted, classify, clustering, drift, events, features, holdout, paths, population, sessions, timed, tuning, users
from tripcast.sources import loaders
from tripcast.sources.exports import import_csv

JOBS = {
    f.__name__: f
    for f in [
        users.stacked_users, users.cleaned_user_ages, users.user_date_features, users.first_active_as_written,
        users.blanked_unknown_gender, users.leading_space_trimmed_users, users.mean_binarized_flags,
        users.account_date_flag, users.epoch_dates, users.sentinel_free_train_users, users.complete_train_users,
        users.filled_train_users, users.column_profile, users.birth_year_age_summary, users.label_distribution,
        users.label_index, users.unseen_category_values, users.first_seen_values, users.destination_by_signup_month,
        sessions.session_category_counts, sessions.session_device_seconds, sessions.session_duration_stats,
        sessions.user_top_device, sessions.session_features, sessions.session_features_wide,
        sessions.orphan_session_users, sessions.repeated_session_lines, sessions.pivot_name_collisions,
        sessions.filled_sessions, sessions.session_activity_by_destination, sessions.approx_duration_quantiles,
        sessions.approx_distinct_actions_per_user, sessions.approx_frequent_actions, sessions.approx_users_per_device,
        features.user_features, features.one_hot_vocabulary, features.one_hot_user_vectors,
        features.one_hot_wide_features, features.tree_nb_feature_rows,
        events.user_event_rows, events.ordered_half_split, events.whole_user_half_split, events.shared_value_codes,
        events.svm_event_holdout_accuracy, events.kernel_svm_predictions,
        clustering.per_column_value_codes, clustering.heatmap_tiles, clustering.kmeans_user_heatmap,
        clustering.kmeans_scaled_user_clusters, clustering.column_pair_distances, clustering.kmeans_feature_clusters,
        classify.naive_bayes_parameters, classify.naive_bayes_class_scores, classify.naive_bayes_top5,
        classify.naive_bayes_holdout_accuracy, classify.language_prior_top5, classify.decision_tree_top5,
        classify.decision_tree_probabilities, classify.decision_tree_labels, classify.logistic_top5,
        classify.logistic_probabilities, boosted.boosted_trees_top5, boosted.boosted_trees_probabilities,
        holdout.holdout_accuracy_by_model, holdout.calibration_by_model, holdout.class_report_by_model,
        holdout.boosted_trees_feature_importance, tuning.boosted_trees_tuning, sessions.device_switch_rate, population.user_population_features,
        timed.session_gap_sessionization, timed.time_of_day_features, timed.pre_booking_features,
        paths.pre_booking_action_paths, drift.new_user_drift,
        loaders.load_train_users, loaders.load_test_users, loaders.load_sessions, loaders.load_buckets,
    ]
}


def main(argv=None) -> int:
    ap = argparse.ArgumentParser(prog="tripcast")
    ap.add_argument("job", nargs="?")
    ap.add_argument("tables_dir", nargs="?")
    ap.add_argument("out_dir", nargs="?")
    ap.add_argument("--list", action="store_true", help="list the jobs")
    args = ap.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted([*JOBS, import_csv.__name__])))
        return 0
    if args.job not in [*JOBS, import_csv.__name__] or not args.tables_dir or not args.out_dir:
        ap.error("give a job name (see --list), the tables folder and an output folder")
    spark = SparkSession.builder.appName(f"tripcast-{args.job}").getOrCreate()
    if args.job == import_csv.__name__:
        import_csv(spark, args.tables_dir, args.out_dir)
    else:
        JOBS[args.job](spark, args.tables_dir).write.mode("overwrite").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Queries over the sample tables compared with their reference SQL in DuckDB."""

import glob
import math
import os

import duckdb
import pytest

from clickframe.plans import ads, evaluation, longhist, rawlog, slice, trials

CASES = [
    (slice.click_rate_slice, slice.CLICK_RATE_SLICE_SQL),
    (ads.fill_missing_ads, ads.FILL_MISSING_SQL),
    (ads.select_user_features, ads.SELECT_FEATURES_SQL),
    (ads.derive_ad_columns, ads.DERIVE_COLUMN_SQL),
    (ads.bucket_hash_users, ads.BUCKET_HASH_SQL),
    (ads.bucket_quantile_price, ads.BUCKET_QUANTILE_SQL),
    (ads.scale_standard_price, ads.SCALE_STANDARD_SQL),
    (ads.scale_minmax_price, ads.SCALE_MINMAX_SQL),
    (ads.split_sequential_ads, ads.SPLIT_SEQUENTIAL_SQL),
    (ads.split_random_ads, ads.SPLIT_RANDOM_SQL),
    (ads.encode_adgroups, ads.ENCODE_CATEGORICAL_SQL),
    (ads.vocab_build_brand, ads.VOCAB_BUILD_SQL),
    (ads.token_counts_ads, ads.TOKEN_COUNTS_SQL),
    (ads.entity_lookup_heavy_user, ads.ENTITY_LOOKUP_SQL),
    (ads.score_lr, ads.SCORE_LR_SQL),
    (longhist.history_recent, longhist.HISTORY_RECENT_SQL),
    (rawlog.paired_align_62, rawlog.PAIRED_ALIGN_SQL),
    (rawlog.sequence_normalize, rawlog.SEQUENCE_NORMALIZE_SQL),
    (ads.encode_click_sequences, ads.ENCODE_SEQUENCE_SQL),
    (ads.encode_user_meta, ads.ENCODE_META_SQL),
    (ads.vocab_extend_categories, ads.VOCAB_EXTEND_SQL),
    (ads.vocab_share_clicks, ads.VOCAB_SHARE_SQL),
    (rawlog.clean_float_lists, rawlog.CLEAN_FLOAT_LIST_SQL),
    (rawlog.dense_seq_pad, rawlog.DENSE_SEQ_PAD_SQL),
    (rawlog.dense_seq_stats, rawlog.DENSE_SEQ_STATS_SQL),
    (ads.score_fm, ads.SCORE_FM_SQL),
    (ads.score_field_weighted, ads.SCORE_FIELD_WEIGHTED_SQL),
    (ads.score_lorentz, ads.SCORE_LORENTZ_SQL),
    (ads.cross_fields, ads.CROSS_FIELDS_SQL),
    (ads.embed_assemble, ads.EMBED_ASSEMBLE_SQL),
    (longhist.pool_sum, longhist.POOL_SUM_SQL),
    (longhist.pool_mean, longhist.POOL_MEAN_SQL),
    (longhist.embed_lookup, longhist.EMBED_LOOKUP_SQL),
    (longhist.history_enrich, longhist.HISTORY_ENRICH_SQL),
    (longhist.long_history_inputs, longhist.LONG_HISTORY_INPUTS_SQL),
    (longhist.embed_align, longhist.EMBED_ALIGN_SQL),
    (longhist.score_two_tower, longhist.SCORE_TWO_TOWER_SQL),
    (longhist.lsh_signature, longhist.LSH_SIGNATURE_SQL),
    (longhist.retrieve_dot, longhist.RETRIEVE_DOT_SQL),
    (longhist.retrieve_hamming, longhist.RETRIEVE_HAMMING_SQL),
    (longhist.pool_collisions, longhist.POOL_COLLISIONS_SQL),
    (longhist.attend_target, longhist.ATTEND_TARGET_SQL),
    (longhist.pool_positional, longhist.POOL_POSITIONAL_SQL),
    (longhist.build_long_dataset, longhist.BUILD_LONG_DATASET_SQL),
    (evaluation.objective_value, evaluation.OBJECTIVE_VALUE_SQL),
    (ads.fm_score_evaluate, ads.FM_SCORE_EVALUATE_SQL),
    (ads.build_ad_dataset, ads.BUILD_AD_DATASET_SQL),
    (ads.encode_ad_table, ads.ENCODE_TABLE_SQL),
    (ads.encoder_roundtrip, ads.ENCODE_TABLE_SQL),
    (longhist.attend_pair_features, longhist.ATTEND_PAIR_FEATURES_SQL),
    (longhist.pool_kmax, longhist.POOL_KMAX_SQL),
    (longhist.attend_topk, longhist.ATTEND_TOPK_SQL),
    (longhist.retrieve_multi, longhist.RETRIEVE_MULTI_SQL),
    (longhist.long_sequence_features, longhist.LONG_SEQUENCE_FEATURES_SQL),
    (evaluation.metric_report, evaluation.METRIC_REPORT_SQL),
    (ads.score_high_order, ads.SCORE_HIGH_ORDER_SQL),
    (ads.feature_catalog, ads.FEATURE_CATALOG_SQL),
    (rawlog.prepare_flat_log, rawlog.PREPARE_FLAT_LOG_SQL),
    (rawlog.build_flat_dataset, rawlog.BUILD_FLAT_DATASET_SQL),
    (rawlog.infer_spec, rawlog.INFER_SPEC_SQL),
    (rawlog.label_distribution, rawlog.LABEL_DISTRIBUTION_SQL),
    (rawlog.binarize_labels, rawlog.BINARIZE_LABEL_SQL),
    (rawlog.clean_ids, rawlog.CLEAN_ID_SQL),
    (rawlog.clean_id_lists, rawlog.CLEAN_ID_LIST_SQL),
    (rawlog.audit_pairs, rawlog.AUDIT_PAIRS_SQL),
    (rawlog.profile_dense, rawlog.PROFILE_DENSE_SQL),
    (rawlog.scan_parquet, rawlog.SCAN_PARQUET_SQL),
    (longhist.history_build, longhist.HISTORY_BUILD_SQL),
    (longhist.history_asof, longhist.HISTORY_ASOF_SQL),
    (longhist.scan_embeddings, longhist.SCAN_EMBEDDINGS_SQL),
    (longhist.vocab_pretrained, longhist.VOCAB_PRETRAINED_SQL),
    (longhist.vocab_identity, longhist.VOCAB_IDENTITY_SQL),
    (longhist.split_by_time, longhist.SPLIT_BY_TIME_SQL),
    (evaluation.metric_logloss, evaluation.METRIC_LOGLOSS_SQL),
    (evaluation.metric_auc, evaluation.METRIC_AUC_SQL),
    (evaluation.metric_gauc, evaluation.METRIC_GAUC_SQL),
    (evaluation.metric_avg_auc, evaluation.METRIC_AVG_AUC_SQL),
    (evaluation.metric_mrr, evaluation.METRIC_MRR_SQL),
    (evaluation.metric_ndcg, evaluation.METRIC_NDCG_SQL),
    (evaluation.metric_auc_binned, evaluation.METRIC_AUC_SQL),
    (evaluation.parameter_counts, evaluation.PARAMETER_COUNTS_SQL),
    (trials.trial_leaderboard, trials.TRIAL_LEADERBOARD_SQL),
]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def sort_key(r):
    return tuple((0, "") if x is None else (1, str(x)) for x in r)


def duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        con.sql(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return con


def close(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if abs(u - v) > 1e-5:
                    return False
            elif isinstance(u, tuple) and isinstance(v, tuple):
                if not close([u], [v]):
                    return False
            elif u != v:
                return False
    return True


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_query_matches_sql(spark, data_root, fn, sql, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    got = sorted((norm(tuple(r)) for r in fn(spark, folder).collect()), key=sort_key)
    want = sorted((norm(tuple(r)) for r in duck(folder).sql(sql).fetchall()), key=sort_key)
    assert close(got, want), (got[:3], want[:3])


@pytest.mark.parametrize("fn,sql", [(ads.derive_ad_columns, ads.DERIVE_COLUMN_SQL), (ads.scale_minmax_price, ads.SCALE_MINMAX_SQL)],
                         ids=["derive_column", "scale_minmax"])
def test_utc_results_do_not_depend_on_session_zone(spark, data_root, fn, sql):
    folder = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = sorted((norm(tuple(r)) for r in fn(spark, folder).collect()), key=sort_key)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want = sorted((norm(tuple(r)) for r in duck(folder).sql(sql).fetchall()), key=sort_key)
    assert close(got, want)

"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a complete query over views named after the tables
(``reviews``, ``reviewers``, ``businesses``, ``review_requests``). The
tests compare the Spark jobs with these statements; they are written for
clarity, not speed.
"""

from __future__ import annotations

# The training ratings: valid stars, copies collapsed, latest per pair.
TRAIN_CTE = """
train AS (
  SELECT user_id, business_id, stars, review_id, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, business_id
                                 ORDER BY created_at DESC, review_id DESC) AS rn
    FROM reviews WHERE stars IN (1, 2, 3, 4, 5)) ranked
  WHERE rn = 1)"""

PAIRS_CTE = """
pairs AS (SELECT DISTINCT user_id, business_id FROM review_requests)"""

LATEST_PROFILE_CTE = """
profiles AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY snapshot_at DESC) AS rn
    FROM reviewers) ranked
  WHERE rn = 1)"""

DEDUPE_REVIEWS_SQL = "SELECT DISTINCT * FROM reviews"

QUARANTINE_BAD_REVIEWS_SQL = """
SELECT DISTINCT review_id, user_id, business_id, stars,
       CASE WHEN stars IS NULL THEN 'missing_stars' ELSE 'out_of_scale' END AS reason
FROM reviews
WHERE stars IS NULL OR isnan(stars) OR stars NOT IN (1, 2, 3, 4, 5)"""

LATEST_RATING_PER_PAIR_SQL = f"WITH {TRAIN_CTE}\nSELECT * FROM train"

LATEST_REVIEWER_PROFILE_SQL = f"WITH {LATEST_PROFILE_CTE}\nSELECT * FROM profiles"

USER_MEANS_SQL = f"""WITH {TRAIN_CTE}
SELECT user_id, avg(stars) AS mean_stars, count(*) AS rating_count FROM train GROUP BY user_id"""

BUSINESS_MEANS_SQL = f"""WITH {TRAIN_CTE}
SELECT business_id, avg(stars) AS mean_stars, count(*) AS rating_count
FROM train GROUP BY business_id"""

GLOBAL_RATING_STATS_SQL = f"""WITH {TRAIN_CTE}
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT business_id) AS n_businesses, avg(stars) AS mean_stars,
       count(*)::DOUBLE / (count(DISTINCT user_id) * count(DISTINCT business_id)) AS density
FROM train"""

LEAVE_ONE_OUT_MEANS_SQL = f"""WITH {TRAIN_CTE},
u AS (SELECT user_id, count(*) AS n, sum(stars) AS s FROM train GROUP BY user_id),
b AS (SELECT business_id, count(*) AS n, sum(stars) AS s FROM train GROUP BY business_id)
SELECT t.user_id, t.business_id, t.stars,
       CASE WHEN u.n > 1 THEN (u.s - t.stars) / (u.n - 1) ELSE t.stars END AS user_mean_loo,
       CASE WHEN b.n > 1 THEN (b.s - t.stars) / (b.n - 1) ELSE t.stars END AS business_mean_loo
FROM train t JOIN u USING (user_id) JOIN b USING (business_id)"""

SCORING_PAIRS_SQL = """
SELECT user_id, business_id, count(*) AS n_requests, count(stars) AS labelled
FROM review_requests GROUP BY user_id, business_id"""

COLD_START_FLAGS_SQL = f"""WITH {TRAIN_CTE}, {PAIRS_CTE},
flags AS (
  SELECT p.user_id, p.business_id,
         p.user_id IN (SELECT user_id FROM train) AS user_known,
         p.business_id IN (SELECT business_id FROM train) AS business_known
  FROM pairs p)
SELECT *, CASE WHEN user_known AND business_known THEN 'warm'
               WHEN business_known THEN 'cold_user'
               WHEN user_known THEN 'cold_business'
               ELSE 'cold_both' END AS segment
FROM flags"""

USER_HISTORIES_SQL = f"""WITH {TRAIN_CTE}
SELECT user_id, list({{'business_id': business_id, 'stars': stars}} ORDER BY business_id) AS history,
       count(*) AS rating_count
FROM train GROUP BY user_id"""

BUSINESS_RATERS_SQL = f"""WITH {TRAIN_CTE}
SELECT business_id, list({{'user_id': user_id, 'stars': stars}} ORDER BY user_id) AS raters,
       count(*) AS rating_count
FROM train GROUP BY business_id"""


def _all_pairs_sql(entity: str, member: str, left: str, right: str) -> str:
    return f"""WITH {TRAIN_CTE},
sizes AS (SELECT {entity} AS e, count(*) AS n FROM train GROUP BY {entity}),
shared AS (
  SELECT a.{entity} AS {left}, b.{entity} AS {right}, count(*) AS shared
  FROM train a JOIN train b ON a.{member} = b.{member} AND a.{entity} < b.{entity}
  GROUP BY 1, 2)
SELECT {left}, {right}, shared,
       shared::DOUBLE / (sa.n + sb.n - shared) AS jaccard
FROM shared JOIN sizes sa ON sa.e = {left} JOIN sizes sb ON sb.e = {right}"""


USER_SIMILARITY_SQL = _all_pairs_sql("user_id", "business_id", "user_a", "user_b")
BUSINESS_SIMILARITY_SQL = _all_pairs_sql("business_id", "user_id", "business_a", "business_b")

EXACT_SIMILAR_BUSINESS_PAIRS_SQL = f"""WITH all_pairs AS ({BUSINESS_SIMILARITY_SQL})
SELECT business_a, business_b, jaccard FROM all_pairs WHERE jaccard >= 0.5"""


def _neighbors_sql(axis: str) -> str:
    """Weighted neighbours of each requested pair, with the neighbour's stats."""
    if axis == "user":
        target, other, exclude = "user_id", "business_id", "AND t.user_id <> p.user_id"
    else:
        target, other, exclude = "business_id", "user_id", ""
    return f"""{TRAIN_CTE}, {PAIRS_CTE},
stats AS (SELECT {target} AS e, count(*) AS n, sum(stars) AS s, avg(stars) AS m
          FROM train GROUP BY {target}),
cand AS (
  SELECT p.user_id, p.business_id, t.{target} AS neighbor_id, t.stars AS neighbor_stars
  FROM pairs p JOIN train t ON t.{other} = p.{other} {exclude}),
needed AS (SELECT DISTINCT {target} AS e, neighbor_id FROM cand),
shared AS (
  SELECT d.e, d.neighbor_id, count(*) AS shared
  FROM needed d
  JOIN train a ON a.{target} = d.e
  JOIN train b ON b.{target} = d.neighbor_id AND b.{other} = a.{other}
  GROUP BY 1, 2),
nb AS (
  SELECT c.*, s.shared::DOUBLE / (st.n + sn.n - s.shared) AS similarity,
         sn.n AS nb_n, sn.s AS nb_sum, sn.m AS nb_mean
  FROM cand c
  JOIN shared s ON s.e = c.{target} AND s.neighbor_id = c.neighbor_id
  JOIN stats st ON st.e = c.{target}
  JOIN stats sn ON sn.e = c.neighbor_id)"""


def _neighbor_list_sql(axis: str) -> str:
    return f"""WITH {_neighbors_sql(axis)}
SELECT user_id, business_id, neighbor_id, similarity, neighbor_stars FROM nb WHERE similarity > 0"""


USER_NEIGHBORS_SQL = _neighbor_list_sql("user")
BUSINESS_NEIGHBORS_SQL = _neighbor_list_sql("business")


def _cf_sql(axis: str, leave_one_out: bool) -> str:
    target = "user_id" if axis == "user" else "business_id"
    centre = ("CASE WHEN nb_n > 1 THEN (nb_sum - neighbor_stars) / (nb_n - 1) "
              "ELSE neighbor_stars END") if leave_one_out else "nb_mean"
    return f"""WITH {_neighbors_sql(axis)},
agg AS (
  SELECT user_id, business_id, sum(similarity * (neighbor_stars - {centre})) AS num,
         sum(abs(similarity)) AS den
  FROM nb WHERE similarity > 0 GROUP BY 1, 2)
SELECT p.user_id, p.business_id,
       CASE WHEN st.m IS NULL THEN 0.0
            WHEN coalesce(a.den, 0) = 0 THEN st.m
            ELSE st.m + a.num / a.den END AS prediction
FROM pairs p
LEFT JOIN stats st ON st.e = p.{target}
LEFT JOIN agg a ON a.user_id = p.user_id AND a.business_id = p.business_id"""


CF_NEIGHBOR_SUPPORT_SQL = f"""WITH {TRAIN_CTE}, {PAIRS_CTE},
un AS (WITH {_neighbors_sql("user")}
       SELECT user_id, business_id, count(*) AS n, sum(abs(similarity)) AS w
       FROM nb WHERE similarity > 0 GROUP BY 1, 2),
bn AS (WITH {_neighbors_sql("business")}
       SELECT user_id, business_id, count(*) AS n, sum(abs(similarity)) AS w
       FROM nb WHERE similarity > 0 GROUP BY 1, 2)
SELECT p.user_id, p.business_id, coalesce(un.n, 0) AS user_neighbors,
       coalesce(un.w, 0.0) AS user_weight, coalesce(bn.n, 0) AS business_neighbors,
       coalesce(bn.w, 0.0) AS business_weight
FROM pairs p
LEFT JOIN un USING (user_id, business_id)
LEFT JOIN bn USING (user_id, business_id)"""

PREDICT_USER_CF_SQL = _cf_sql("user", False)
PREDICT_ITEM_CF_SQL = _cf_sql("business", False)
PREDICT_USER_CF_LOO_SQL = _cf_sql("user", True)
PREDICT_ITEM_CF_LOO_SQL = _cf_sql("business", True)

PREDICT_ITEM_BASELINE_SQL = f"""WITH {TRAIN_CTE}, {PAIRS_CTE},
means AS (SELECT business_id, avg(stars) AS m FROM train GROUP BY business_id)
SELECT p.user_id, p.business_id, coalesce(t.stars, means.m, 0.0) AS prediction
FROM pairs p
LEFT JOIN train t ON t.user_id = p.user_id AND t.business_id = p.business_id
LEFT JOIN means ON means.business_id = p.business_id"""

PROFILE_FEATURES_SQL = f"""WITH {TRAIN_CTE}, {LATEST_PROFILE_CTE}
SELECT t.user_id, t.business_id, t.stars,
       pr.review_count AS user_review_count, pr.useful AS user_useful,
       pr.average_stars AS user_average_stars,
       b.stars AS business_stars, b.review_count AS business_review_count
FROM train t
LEFT JOIN profiles pr ON pr.user_id = t.user_id
LEFT JOIN businesses b ON b.business_id = t.business_id"""

PROFILE_COVERAGE_REPORT_SQL = f"""WITH {PAIRS_CTE}, {LATEST_PROFILE_CTE}
SELECT count(*) AS n_pairs,
       count(*) FILTER (WHERE pr.user_id IS NULL) AS no_user_profile,
       count(*) FILTER (WHERE b.business_id IS NULL) AS no_business_profile,
       count(*) FILTER (WHERE pr.review_count IS NULL OR pr.useful IS NULL
                        OR pr.average_stars IS NULL OR b.stars IS NULL
                        OR b.review_count IS NULL) AS incomplete_features
FROM pairs p
LEFT JOIN profiles pr ON pr.user_id = p.user_id
LEFT JOIN businesses b ON b.business_id = p.business_id"""

ID_DICTIONARY_SQL = f"""WITH {TRAIN_CTE},
ids AS (
  SELECT 'user' AS axis, user_id AS id FROM train
  UNION SELECT 'user', user_id FROM review_requests
  UNION SELECT 'business', business_id FROM train
  UNION SELECT 'business', business_id FROM review_requests)
SELECT axis, id, row_number() OVER (PARTITION BY axis ORDER BY id) - 1 AS idx FROM ids"""

ENCODE_IDS_SQL = f"""WITH dictionary AS ({ID_DICTIONARY_SQL}), {TRAIN_CTE}
SELECT t.user_id, t.business_id, u.idx::INTEGER AS user_idx, b.idx::INTEGER AS business_idx, t.stars
FROM train t
JOIN dictionary u ON u.axis = 'user' AND u.id = t.user_id
JOIN dictionary b ON b.axis = 'business' AND b.id = t.business_id"""

DECODE_IDS_SQL = "SELECT DISTINCT user_id, business_id FROM review_requests"

STREAMING_BASELINE_SCORING_SQL = f"""WITH {TRAIN_CTE},
means AS (SELECT business_id, avg(stars) AS m FROM train GROUP BY business_id)
SELECT r.request_id, r.user_id, r.business_id, coalesce(t.stars, means.m, 0.0) AS prediction
FROM review_requests r
LEFT JOIN train t ON t.user_id = r.user_id AND t.business_id = r.business_id
LEFT JOIN means ON means.business_id = r.business_id"""


# MinHash banding as the LSH jobs do it: H(s) = first 8 hex digits of md5(s),
# P = 2^31 - 1, x = H(user_id) mod P, a_k = 1 + H('a' || k) mod (P - 1),
# b_k = H('b' || k) mod P, h_k = (a_k x + b_k) mod P, k = 0..39, 20 bands of 2.
MINHASH_CTE = """
coef AS (
  SELECT range AS k,
         1 + ('0x' || substr(md5('a' || range), 1, 8))::BIGINT % 2147483646 AS a,
         ('0x' || substr(md5('b' || range), 1, 8))::BIGINT % 2147483647 AS b
  FROM range(40)),
hashed AS (
  SELECT business_id, ('0x' || substr(md5(user_id), 1, 8))::BIGINT % 2147483647 AS x FROM train),
sig AS (
  SELECT business_id, k, min((a * x + b) % 2147483647) AS h
  FROM hashed, coef GROUP BY business_id, k),
bands AS (
  SELECT business_id, k // 2 AS band, list(h ORDER BY k) AS band_key FROM sig GROUP BY 1, 2),
buckets AS (
  SELECT band, band_key, count(*) AS bucket_size FROM bands GROUP BY 1, 2 HAVING count(*) > 1),
members AS (SELECT b.* , k.bucket_size FROM bands b JOIN buckets k USING (band, band_key)),
candidates AS (
  SELECT DISTINCT m1.business_id AS business_a, m2.business_id AS business_b
  FROM members m1 JOIN members m2
    ON m1.band = m2.band AND m1.band_key = m2.band_key AND m1.business_id < m2.business_id),
sizes AS (SELECT business_id, count(*) AS n FROM train GROUP BY business_id),
verified AS (
  SELECT c.business_a, c.business_b,
         count(*)::DOUBLE / (sa.n + sb.n - count(*)) AS jaccard
  FROM candidates c
  JOIN train t1 ON t1.business_id = c.business_a
  JOIN train t2 ON t2.business_id = c.business_b AND t2.user_id = t1.user_id
  JOIN sizes sa ON sa.business_id = c.business_a
  JOIN sizes sb ON sb.business_id = c.business_b
  GROUP BY c.business_a, c.business_b, sa.n, sb.n
  HAVING count(*)::DOUBLE / (sa.n + sb.n - count(*)) >= 0.5),
sym_pairs AS (
  SELECT business_a AS business_id, business_b AS partner_id, jaccard FROM verified
  UNION ALL SELECT business_b, business_a, jaccard FROM verified)"""

MINHASH_SIGNATURES_SQL = f"""WITH {TRAIN_CTE}, {MINHASH_CTE}
SELECT business_id, list(h ORDER BY k) AS signature FROM sig GROUP BY business_id"""

LSH_BANDS_SQL = f"""WITH {TRAIN_CTE}, {MINHASH_CTE}
SELECT business_id, band::INTEGER AS band, band_key FROM bands"""

LSH_BUCKETS_SQL = f"""WITH {TRAIN_CTE}, {MINHASH_CTE}
SELECT band::INTEGER AS band, band_key, business_id, bucket_size FROM members"""

LSH_BUCKET_SIZES_SQL = f"""WITH {TRAIN_CTE}, {MINHASH_CTE},
all_buckets AS (SELECT band, band_key, count(*) AS bucket_size FROM bands GROUP BY 1, 2)
SELECT band::INTEGER AS band, bucket_size, count(*) AS n_buckets,
       (count(*) * bucket_size * (bucket_size - 1) // 2)::BIGINT AS pair_slots
FROM all_buckets GROUP BY band, bucket_size"""

LSH_CANDIDATE_PAIRS_SQL = f"""WITH {TRAIN_CTE}, {MINHASH_CTE}
SELECT business_a, business_b FROM candidates"""

LSH_SIMILAR_PAIRS_SQL = f"""WITH {TRAIN_CTE}, {MINHASH_CTE}
SELECT business_a, business_b, jaccard FROM verified"""

SYMMETRIC_BUSINESS_PAIRS_SQL = f"""WITH {TRAIN_CTE}, {MINHASH_CTE}
SELECT business_id, partner_id, jaccard FROM sym_pairs"""

LSH_RECALL_SQL = f"""WITH exact AS ({EXACT_SIMILAR_BUSINESS_PAIRS_SQL}),
found AS ({LSH_SIMILAR_PAIRS_SQL})
SELECT count(*) AS true_pairs, count(f.business_a) AS found_pairs,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(f.business_a)::DOUBLE / count(*) END AS recall
FROM exact e LEFT JOIN found f USING (business_a, business_b)"""

LSH_NEIGHBORS_CTE = """
lsh_nb AS (
  SELECT p.user_id, p.business_id, coalesce(s.partner_id, p.business_id) AS neighbor_id,
         coalesce(s.jaccard, 1.0) AS similarity
  FROM pairs p LEFT JOIN sym_pairs s ON s.business_id = p.business_id)"""

LSH_BUSINESS_NEIGHBORS_SQL = f"""WITH {TRAIN_CTE}, {PAIRS_CTE}, {MINHASH_CTE}, {LSH_NEIGHBORS_CTE}
SELECT user_id, business_id, neighbor_id, similarity FROM lsh_nb"""

PREDICT_LSH_ITEM_CF_SQL = f"""WITH {TRAIN_CTE}, {PAIRS_CTE}, {MINHASH_CTE}, {LSH_NEIGHBORS_CTE},
means AS (SELECT business_id, avg(stars) AS m FROM train GROUP BY business_id),
agg AS (
  SELECT n.user_id, n.business_id,
         sum(n.similarity * (t.stars - nm.m)) AS num, sum(abs(n.similarity)) AS den
  FROM lsh_nb n
  JOIN train t ON t.user_id = n.user_id AND t.business_id = n.neighbor_id
  JOIN means nm ON nm.business_id = n.neighbor_id
  GROUP BY 1, 2)
SELECT p.user_id, p.business_id,
       CASE WHEN m.m IS NULL THEN 0.0
            WHEN coalesce(a.den, 0) = 0 THEN m.m
            ELSE m.m + a.num / a.den END AS prediction
FROM pairs p
LEFT JOIN means m ON m.business_id = p.business_id
LEFT JOIN agg a ON a.user_id = p.user_id AND a.business_id = p.business_id"""


def _ols_ctes(name: str, fit: str, features: list[str], label: str) -> tuple[str, dict]:
    """Least squares with intercept as a chain of one-row CTEs (modified Gram-Schmidt).

    ``fit`` is a relation holding the features and the label. The chain
    ends in CTE ``{name}_k{p}`` holding every constant, each named with the
    prefix ``{name}_``. Returns the CTE text and a dict with
    ``predict(alias)`` (a row-level prediction expression over columns of
    ``alias``), ``coefficients`` (expressions over the last CTE, intercept
    first) and ``last`` (the name of the last CTE).
    """
    p = len(features)

    def c(const: str) -> str:
        return f"{name}_{const}"

    means = ", ".join([f"avg({f}) AS {c(f'm_{i}')}" for i, f in enumerate(features)]
                      + [f"avg({label}) AS {c('m_y')}"])
    ctes = [f"{name}_k0 AS (SELECT {means} FROM {fit})"]

    def z(j: int, row: str) -> str:
        return residual(j, j, row)

    def residual(k: int, j: int, row: str) -> str:
        # x_k centred, minus its projections on z_0 .. z_{j-1}
        base = f"({row}.{features[k]} - {c(f'm_{k}')})"
        for i in range(j):
            base = f"({base} - {c(f'c_{k}_{i}')} * {z(i, row)})"
        return base

    def y_residual(j: int, row: str) -> str:
        base = f"({row}.{label} - {c('m_y')})"
        for i in range(j):
            base = f"({base} - {c(f'g_{i}')} * {z(i, row)})"
        return base

    for j in range(p):
        zj = z(j, "f")
        cols = [f"sum({zj} * {residual(k, j, 'f')}) / sum({zj} * {zj}) AS {c(f'c_{k}_{j}')}"
                for k in range(j + 1, p)]
        cols.append(f"sum({zj} * {y_residual(j, 'f')}) / sum({zj} * {zj}) AS {c(f'g_{j}')}")
        ctes.append(f"{name}_k{j + 1} AS (SELECT {name}_k{j}.*, {', '.join(cols)} "
                    f"FROM {fit} f, {name}_k{j} GROUP BY ALL)")

    def predict(row: str) -> str:
        return " + ".join([c("m_y")] + [f"{c(f'g_{j}')} * {z(j, row)}" for j in range(p)])

    # z_k = sum_i T[k][i] (x_i - m_i), so beta_i = sum_k g_k T[k][i].
    t = [[None] * p for _ in range(p)]
    for k in range(p):
        for i in range(p):
            if i > k:
                t[k][i] = "0"
            elif i == k:
                t[k][i] = "1"
            else:
                t[k][i] = "(-(" + " + ".join(f"{c(f'c_{k}_{j}')} * {t[j][i]}"
                                             for j in range(i, k)) + "))"
    betas = ["(" + " + ".join(f"{c(f'g_{k}')} * {t[k][i]}" for k in range(i, p)) + ")"
             for i in range(p)]
    intercept = ("(" + c("m_y") + " - ("
                 + " + ".join(f"{b} * {c(f'm_{i}')}" for i, b in enumerate(betas)) + "))")
    return ",\n".join(ctes), {"predict": predict, "coefficients": [intercept, *betas],
                              "last": f"{name}_k{p}"}


FEATURE_NAMES = ["user_review_count", "user_useful", "user_average_stars",
                 "business_stars", "business_review_count"]
BLEND_INPUTS = ["item_baseline", "user_cf", "item_cf", "feature_regression", "user_mean"]

_FR_CTES, _FR = _ols_ctes("fr", "fr_fit", FEATURE_NAMES, "stars")
_BL_CTES, _BL = _ols_ctes("bl", "bl_fit", BLEND_INPUTS, "stars")


def _coefficient_rows(ols: dict, names: list[str]) -> str:
    rows = ", ".join(f"('{n}', {c})" for n, c in zip(["intercept", *names], ols["coefficients"]))
    return f"SELECT t.term, t.coefficient FROM {ols['last']}, (VALUES {rows}) AS t(term, coefficient)"


def _hybrid_ctes(first_input_sql: str) -> str:
    """The whole blend: stacked inputs, feature regression and blend fit, as CTEs."""
    return f"""{TRAIN_CTE}, {PAIRS_CTE}, {LATEST_PROFILE_CTE},
first_input AS ({first_input_sql}),
ucf AS ({PREDICT_USER_CF_SQL}),
icf AS ({PREDICT_ITEM_CF_SQL}),
features AS (
  SELECT x.user_id, x.business_id, pr.review_count AS user_review_count, pr.useful AS user_useful,
         pr.average_stars AS user_average_stars, b.stars AS business_stars,
         b.review_count AS business_review_count
  FROM (SELECT user_id, business_id FROM train UNION SELECT user_id, business_id FROM pairs) x
  LEFT JOIN profiles pr ON pr.user_id = x.user_id
  LEFT JOIN businesses b ON b.business_id = x.business_id),
fr_fit AS (
  SELECT t.stars, f.* FROM train t JOIN features f USING (user_id, business_id)
  WHERE f.user_review_count IS NOT NULL AND f.user_useful IS NOT NULL
    AND f.user_average_stars IS NOT NULL AND f.business_stars IS NOT NULL
    AND f.business_review_count IS NOT NULL),
{_FR_CTES},
fr AS (
  SELECT p.user_id, p.business_id, {_FR["predict"]("f")} AS prediction
  FROM pairs p JOIN features f USING (user_id, business_id), {_FR["last"]}),
gm AS (SELECT avg(stars) AS m FROM train),
um AS (SELECT user_id, avg(stars) AS m FROM train GROUP BY user_id),
stacked AS (
  SELECT p.user_id, p.business_id, fi.prediction AS item_baseline, u.prediction AS user_cf,
         i.prediction AS item_cf, coalesce(fr.prediction, gm.m) AS feature_regression,
         coalesce(um.m, 0.0) AS user_mean
  FROM pairs p
  JOIN first_input fi USING (user_id, business_id)
  JOIN ucf u USING (user_id, business_id)
  JOIN icf i USING (user_id, business_id)
  JOIN fr USING (user_id, business_id)
  LEFT JOIN um USING (user_id), gm),
labelled AS (
  SELECT user_id, business_id, stars FROM review_requests
  WHERE holdout = 'validation' AND stars IS NOT NULL),
bl_fit AS (SELECT l.stars, s.* EXCLUDE (user_id, business_id)
           FROM labelled l JOIN stacked s USING (user_id, business_id)),
{_BL_CTES},
blended AS (
  SELECT f.user_id, f.business_id, {_BL["predict"]("f")} AS prediction FROM stacked f, {_BL["last"]}),
scored AS (
  SELECT l.stars, s.*, b.prediction AS blend, gm.m AS global_mean,
         CASE WHEN s.user_id IN (SELECT user_id FROM train) AND s.business_id IN
                   (SELECT business_id FROM train) THEN 'warm'
              WHEN s.business_id IN (SELECT business_id FROM train) THEN 'cold_user'
              WHEN s.user_id IN (SELECT user_id FROM train) THEN 'cold_business'
              ELSE 'cold_both' END AS segment
  FROM labelled l JOIN stacked s USING (user_id, business_id)
  JOIN blended b USING (user_id, business_id), gm)"""


HYBRID_CTES = _hybrid_ctes(PREDICT_ITEM_BASELINE_SQL)
HYBRID_LSH_CTES = _hybrid_ctes(PREDICT_LSH_ITEM_CF_SQL)

FIT_FEATURE_REGRESSION_SQL = f"""WITH {HYBRID_CTES}
{_coefficient_rows(_FR, FEATURE_NAMES)}"""

PREDICT_FEATURE_REGRESSION_SQL = f"""WITH {HYBRID_CTES}
SELECT user_id, business_id, prediction FROM fr"""

STACK_PREDICTIONS_SQL = f"""WITH {HYBRID_CTES}
SELECT * FROM stacked"""

FIT_BLEND_SQL = f"""WITH {HYBRID_CTES}
{_coefficient_rows(_BL, BLEND_INPUTS)}"""

PREDICT_BLEND_SQL = f"""WITH {HYBRID_CTES}
SELECT user_id, business_id, prediction FROM blended"""

HYBRID_LSH_PREDICTIONS_SQL = f"""WITH {HYBRID_LSH_CTES}
SELECT user_id, business_id, prediction FROM blended"""

CLAMP_PREDICTIONS_SQL = f"""WITH {HYBRID_CTES}
SELECT user_id, business_id,
       CASE WHEN prediction IS NULL OR isnan(prediction) THEN NULL
            ELSE least(greatest(prediction, 1.0), 5.0) END AS prediction
FROM blended"""

VALIDATION_RMSE_SQL = f"""WITH {HYBRID_CTES}
SELECT count(blend) AS n_scored, count(*) - count(blend) AS n_unscored,
       sqrt(avg((blend - stars) ^ 2)) AS rmse
FROM scored"""

# The five absolute-error bins of the error histogram, as reported.
ERROR_BINS_CTE = """
bins AS (SELECT * FROM (VALUES (0, '>=0 and <1'), (1, '>=1 and <2'), (2, '>=2 and <3'),
                               (3, '>=3 and <4'), (4, '>=4')) AS t(idx, bin))"""

ERROR_DISTRIBUTION_SQL = f"""WITH {HYBRID_CTES}, {ERROR_BINS_CTE}
SELECT bins.bin, count(s.stars) AS n
FROM bins LEFT JOIN scored s ON least(floor(abs(s.blend - s.stars)), 4) = bins.idx
GROUP BY bins.bin"""

_MODELS = ["global_mean", *BLEND_INPUTS, "blend"]
_LONG = " UNION ALL ".join(f"SELECT '{m}' AS model, {m} AS prediction, stars FROM scored"
                           for m in _MODELS)

MODEL_RMSE_COMPARISON_SQL = f"""WITH {HYBRID_CTES}, long AS ({_LONG})
SELECT model, count(prediction) AS n_scored, sqrt(avg((prediction - stars) ^ 2)) AS rmse
FROM long GROUP BY model"""

ERROR_DISTRIBUTION_BY_MODEL_SQL = f"""WITH {HYBRID_CTES}, {ERROR_BINS_CTE}, long AS ({_LONG}),
models AS (SELECT DISTINCT model FROM long)
SELECT m.model, bins.bin, count(l.stars) AS n
FROM models m CROSS JOIN bins
LEFT JOIN long l ON l.model = m.model AND least(floor(abs(l.prediction - l.stars)), 4) = bins.idx
GROUP BY m.model, bins.bin"""

RMSE_BY_COLD_START_SEGMENT_SQL = f"""WITH {HYBRID_CTES},
segments AS (SELECT * FROM (VALUES ('warm'), ('cold_user'), ('cold_business'), ('cold_both'))
             AS t(segment))
SELECT g.segment, count(s.blend) AS n_scored, sqrt(avg((s.blend - s.stars) ^ 2)) AS rmse
FROM segments g LEFT JOIN scored s ON s.segment = g.segment
GROUP BY g.segment"""

CLAMPED_VALIDATION_RMSE_SQL = f"""WITH {HYBRID_CTES}
SELECT count(blend) AS n_scored, sqrt(avg((blend - stars) ^ 2)) AS rmse,
       sqrt(avg((least(greatest(blend, 1.0), 5.0) - stars) ^ 2)) AS clamped_rmse,
       count(*) FILTER (WHERE blend < 1 OR blend > 5) AS n_clamped
FROM scored"""


_HO_CTES, _HO = _ols_ctes("ho", "ho_fit", BLEND_INPUTS, "stars")

# Labelled rows split by pair: the first 8 hex digits of md5(user_id || '|' || business_id),
# modulo 1000, below 500 fit the blend and the rest are held out.
BLEND_HOLDOUT_RMSE_SQL = f"""WITH {HYBRID_CTES},
split AS (
  SELECT l.*, (('0x' || substr(md5(l.user_id || '|' || l.business_id), 1, 8))::BIGINT % 1000) < 500
              AS in_fit
  FROM labelled l),
ho_fit AS (SELECT sp.stars, s.* EXCLUDE (user_id, business_id)
           FROM split sp JOIN stacked s USING (user_id, business_id) WHERE sp.in_fit),
{_HO_CTES},
held AS (
  SELECT sp.stars, {_HO["predict"]("s")} AS prediction, {_BL["predict"]("s")} AS in_sample
  FROM split sp JOIN stacked s USING (user_id, business_id), {_HO["last"]}, {_BL["last"]}
  WHERE NOT sp.in_fit)
SELECT (SELECT count(*) FROM split WHERE in_fit) AS n_fit, count(prediction) AS n_scored,
       sqrt(avg((prediction - stars) ^ 2)) AS rmse, sqrt(avg((in_sample - stars) ^ 2)) AS in_sample_rmse
FROM held"""


_CV_FOLDS = 5
_CV = [_ols_ctes(f"cv{k}", f"cv{k}_fit", BLEND_INPUTS, "stars") for k in range(_CV_FOLDS)]
_CV_FITS = ",\n".join(
    f"cv{k}_fit AS (SELECT s.stars, st.* EXCLUDE (user_id, business_id) FROM folds s "
    f"JOIN stacked st USING (user_id, business_id) WHERE s.fold <> {k}),\n{_CV[k][0]}"
    for k in range(_CV_FOLDS))
_CV_SCORED = " UNION ALL ".join(
    f"SELECT s.fold, s.stars, {_CV[k][1]['predict']('st')} AS prediction FROM folds s "
    f"JOIN stacked st USING (user_id, business_id), {_CV[k][1]['last']} WHERE s.fold = {k}"
    for k in range(_CV_FOLDS))

# Labelled rows in five folds by pair: the first 8 hex digits of
# md5(user_id || '|' || business_id), modulo 5.
BLEND_CROSS_VALIDATED_RMSE_SQL = f"""WITH {HYBRID_CTES},
folds AS (
  SELECT l.*, ('0x' || substr(md5(l.user_id || '|' || l.business_id), 1, 8))::BIGINT % {_CV_FOLDS}
              AS fold
  FROM labelled l),
{_CV_FITS},
cv_scored AS ({_CV_SCORED}),
fold_names AS (SELECT range AS fold FROM range({_CV_FOLDS}))
SELECT f.fold::VARCHAR AS fold, count(c.prediction) AS n_scored,
       sqrt(avg((c.prediction - c.stars) ^ 2)) AS rmse
FROM fold_names f LEFT JOIN cv_scored c ON c.fold = f.fold GROUP BY f.fold
UNION ALL
SELECT 'all', count(prediction), sqrt(avg((prediction - stars) ^ 2)) FROM cv_scored"""


POINT_IN_TIME_TRAINING_SET_SQL = """
WITH valid AS (
  SELECT review_id, user_id, business_id, created_at, stars, greatest(created_at, min(ingested_at)) AS known_from
  FROM reviews WHERE stars IN (1, 2, 3, 4, 5) GROUP BY review_id, user_id, business_id, created_at, stars),
by_user AS (
  SELECT v.review_id, count(*) AS n, avg(k.stars) AS mean
  FROM valid v JOIN valid k ON k.user_id = v.user_id AND k.known_from < v.created_at GROUP BY v.review_id),
by_business AS (
  SELECT v.review_id, count(*) AS n, avg(k.stars) AS mean
  FROM valid v JOIN valid k ON k.business_id = v.business_id AND k.known_from < v.created_at GROUP BY v.review_id),
profile AS (
  SELECT v.review_id, max(struct_pack(s := r.snapshot_at, c := r.review_count, u := r.useful, a := r.average_stars)) AS p
  FROM valid v JOIN reviewers r ON r.user_id = v.user_id AND r.snapshot_at <= v.created_at GROUP BY v.review_id)
SELECT v.review_id, v.user_id, v.business_id, v.created_at, v.stars,
       coalesce(u.n, 0) AS user_ratings, u.mean AS user_mean, coalesce(b.n, 0) AS business_ratings, b.mean AS business_mean,
       p.c AS user_review_count, p.u AS user_useful, p.a AS user_average_stars
FROM valid v LEFT JOIN by_user u USING (review_id) LEFT JOIN by_business b USING (review_id) LEFT JOIN profile USING (review_id)"""

DISTANCE_MACRO = """2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
  + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))"""

PREDICT_COLD_BUSINESSES_SQL = f"""WITH {TRAIN_CTE},
means AS (SELECT business_id, avg(stars) AS mean FROM train GROUP BY business_id),
cold AS (SELECT * FROM businesses WHERE business_id NOT IN (SELECT business_id FROM means)),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY business_id ORDER BY km) AS place FROM (
    SELECT a.business_id, m.mean, {DISTANCE_MACRO} AS km
    FROM cold a CROSS JOIN businesses b JOIN means m ON m.business_id = b.business_id) pairs)
SELECT c.business_id, avg(r.mean) AS prediction, count(r.mean) AS n_neighbors, max(r.km) AS farthest_km
FROM cold c LEFT JOIN ranked r ON r.business_id = c.business_id AND r.place <= 10 GROUP BY c.business_id"""

DUPLICATE_LISTINGS_SQL = f"""
WITH named AS (
  SELECT business_id, latitude, longitude,
         trim(regexp_replace(lower(name), '[\\p{{Z}}\\x09-\\x0D\\x{{85}}]+', ' ', 'g')) AS name FROM businesses)
SELECT * FROM (
  SELECT a.business_id AS business_a, b.business_id AS business_b, levenshtein(a.name, b.name)::INT AS edits,
         {DISTANCE_MACRO} AS distance_km
  FROM named a JOIN named b ON a.business_id < b.business_id AND abs(length(a.name) - length(b.name)) <= 2
  WHERE a.name != '' AND b.name != '') pairs
WHERE edits <= 2 AND distance_km <= 5"""


RANKING_ACCURACY_BY_MODEL_SQL = f"""WITH {HYBRID_CTES}, long AS ({_LONG}),
rounded AS (SELECT model, stars, round(prediction, 6) AS p FROM long WHERE model != 'global_mean')
SELECT a.model, count(*) AS n_pairs, avg(CASE WHEN b.p > a.p THEN 1 WHEN b.p = a.p THEN 0.5 ELSE 0 END) AS accuracy
FROM rounded a JOIN rounded b ON a.model = b.model AND a.stars < b.stars GROUP BY a.model"""

ERROR_BREAKDOWN_SQL = f"""WITH {HYBRID_CTES}, latest AS (
  SELECT user_id, max_by(member_since, snapshot_at) AS member_since FROM reviewers GROUP BY user_id),
rows AS (
  SELECT s.stars, s.blend, b.state, b.attributes.price_range AS price_range, year(r.member_since)::INT AS member_year
  FROM scored s LEFT JOIN businesses b USING (business_id) LEFT JOIN latest r USING (user_id))
SELECT grouping(state) = 0 AS by_state, grouping(price_range) = 0 AS by_price_range, grouping(member_year) = 0 AS by_member_year,
       state, price_range, member_year, count(*) AS n_rows, avg(stars) AS mean_stars, avg(blend) AS mean_prediction,
       sqrt(avg((blend - stars) ^ 2)) AS rmse
FROM rows GROUP BY CUBE (state, price_range, member_year)"""


POPULARITY_BACKTEST_SQL = f"""WITH early AS (
  SELECT * FROM reviews WHERE created_at < TIMESTAMP '2026-01-01' AND ingested_at < TIMESTAMP '2026-01-01'),
{TRAIN_CTE.replace("FROM reviews", "FROM early")},
popular AS (SELECT business_id, count(*) AS n FROM train GROUP BY business_id),
candidates AS (
  SELECT u.user_id, p.business_id, row_number() OVER (PARTITION BY u.user_id ORDER BY p.n DESC, p.business_id) AS place
  FROM (SELECT DISTINCT user_id FROM train) u CROSS JOIN popular p ANTI JOIN train t ON t.user_id = u.user_id AND t.business_id = p.business_id),
liked AS (
  SELECT DISTINCT user_id, business_id FROM reviews WHERE created_at >= TIMESTAMP '2026-01-01' AND stars IN (4, 5)),
users AS (
  SELECT user_id, count(*) AS liked, count(*) FILTER (WHERE place <= 10) AS hits
  FROM candidates JOIN liked USING (user_id, business_id) GROUP BY user_id)
SELECT 'popularity' AS model, count(*) AS n_users, avg((hits > 0)::DOUBLE) AS hit_rate, avg(hits / 10) AS precision, avg(hits / liked) AS recall
FROM users"""


VALID_REVIEWS_CTE = "valid AS (SELECT DISTINCT * FROM reviews WHERE stars IN (1, 2, 3, 4, 5))"

STREAMING_RATING_BURSTS_SQL = f"""WITH {VALID_REVIEWS_CTE},
marked AS (
  SELECT *, created_at - lag(created_at) OVER own < INTERVAL 3 HOURS AS goes_on FROM valid
  WHERE ingested_at <= created_at + INTERVAL 48 HOURS WINDOW own AS (PARTITION BY business_id ORDER BY created_at)),
numbered AS (
  SELECT *, count(*) FILTER (WHERE goes_on IS DISTINCT FROM true) OVER (PARTITION BY business_id ORDER BY created_at) AS run FROM marked)
SELECT business_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS n_ratings, avg(stars) AS mean_stars
FROM numbered GROUP BY business_id, run HAVING count(*) >= 3"""

STREAMING_RECENT_RATINGS_SQL = f"""WITH {VALID_REVIEWS_CTE}
SELECT q.request_id, q.user_id, q.requested_at, v.review_id, v.business_id AS rated_business_id, v.stars, v.created_at
FROM review_requests q LEFT JOIN valid v ON v.user_id = q.user_id AND v.created_at <= q.requested_at
  AND v.created_at >= q.requested_at - INTERVAL 30 DAYS AND v.ingested_at <= q.requested_at"""


def reference_queries() -> dict[str, str]:
    """Job name → reference SQL, for the jobs whose result SQL states exactly."""
    return {
        "dedupe_reviews": DEDUPE_REVIEWS_SQL,
        "quarantine_bad_reviews": QUARANTINE_BAD_REVIEWS_SQL,
        "latest_rating_per_pair": LATEST_RATING_PER_PAIR_SQL,
        "upsert_ratings_table": LATEST_RATING_PER_PAIR_SQL,
        "streaming_ratings_upsert": LATEST_RATING_PER_PAIR_SQL,
        "latest_reviewer_profile": LATEST_REVIEWER_PROFILE_SQL,
        "user_means": USER_MEANS_SQL,
        "streaming_user_means": USER_MEANS_SQL,
        "business_means": BUSINESS_MEANS_SQL,
        "streaming_business_means": BUSINESS_MEANS_SQL,
        "global_rating_stats": GLOBAL_RATING_STATS_SQL,
        "leave_one_out_means": LEAVE_ONE_OUT_MEANS_SQL,
        "scoring_pairs": SCORING_PAIRS_SQL,
        "cold_start_flags": COLD_START_FLAGS_SQL,
        "user_histories": USER_HISTORIES_SQL,
        "business_raters": BUSINESS_RATERS_SQL,
        "user_similarity": USER_SIMILARITY_SQL,
        "business_similarity": BUSINESS_SIMILARITY_SQL,
        "exact_similar_business_pairs": EXACT_SIMILAR_BUSINESS_PAIRS_SQL,
        "user_neighbors": USER_NEIGHBORS_SQL,
        "business_neighbors": BUSINESS_NEIGHBORS_SQL,
        "predict_user_cf": PREDICT_USER_CF_SQL,
        "predict_item_cf": PREDICT_ITEM_CF_SQL,
        "predict_user_cf_loo": PREDICT_USER_CF_LOO_SQL,
        "predict_item_cf_loo": PREDICT_ITEM_CF_LOO_SQL,
        "cf_neighbor_support": CF_NEIGHBOR_SUPPORT_SQL,
        "predict_item_baseline": PREDICT_ITEM_BASELINE_SQL,
        "profile_features": PROFILE_FEATURES_SQL,
        "profile_coverage_report": PROFILE_COVERAGE_REPORT_SQL,
        "id_dictionary": ID_DICTIONARY_SQL,
        "encode_ids": ENCODE_IDS_SQL,
        "decode_ids": DECODE_IDS_SQL,
        "streaming_baseline_scoring": STREAMING_BASELINE_SCORING_SQL,
        "minhash_signatures": MINHASH_SIGNATURES_SQL,
        "lsh_bands": LSH_BANDS_SQL,
        "lsh_buckets": LSH_BUCKETS_SQL,
        "lsh_candidate_pairs": LSH_CANDIDATE_PAIRS_SQL,
        "lsh_bucket_sizes": LSH_BUCKET_SIZES_SQL,
        "lsh_similar_pairs": LSH_SIMILAR_PAIRS_SQL,
        "symmetric_business_pairs": SYMMETRIC_BUSINESS_PAIRS_SQL,
        "point_in_time_training_set": POINT_IN_TIME_TRAINING_SET_SQL,
        "predict_cold_businesses": PREDICT_COLD_BUSINESSES_SQL,
        "streaming_rating_bursts": STREAMING_RATING_BURSTS_SQL,
        "streaming_recent_ratings": STREAMING_RECENT_RATINGS_SQL,
        "ranking_accuracy_by_model": RANKING_ACCURACY_BY_MODEL_SQL,
        "error_breakdown": ERROR_BREAKDOWN_SQL,
        "lsh_recall": LSH_RECALL_SQL,
        "lsh_business_neighbors": LSH_BUSINESS_NEIGHBORS_SQL,
        "predict_lsh_item_cf": PREDICT_LSH_ITEM_CF_SQL,
        "fit_feature_regression": FIT_FEATURE_REGRESSION_SQL,
        "predict_feature_regression": PREDICT_FEATURE_REGRESSION_SQL,
        "stack_predictions": STACK_PREDICTIONS_SQL,
        "fit_blend": FIT_BLEND_SQL,
        "predict_blend": PREDICT_BLEND_SQL,
        "hybrid_rating_predictions": PREDICT_BLEND_SQL,
        "write_predictions_csv": PREDICT_BLEND_SQL,
        "hybrid_lsh_predictions": HYBRID_LSH_PREDICTIONS_SQL,
        "clamp_predictions": CLAMP_PREDICTIONS_SQL,
        "validation_rmse": VALIDATION_RMSE_SQL,
        "error_distribution": ERROR_DISTRIBUTION_SQL,
        "model_rmse_comparison": MODEL_RMSE_COMPARISON_SQL,
        "error_distribution_by_model": ERROR_DISTRIBUTION_BY_MODEL_SQL,
        "rmse_by_cold_start_segment": RMSE_BY_COLD_START_SEGMENT_SQL,
        "clamped_validation_rmse": CLAMPED_VALIDATION_RMSE_SQL,
        "blend_holdout_rmse": BLEND_HOLDOUT_RMSE_SQL,
        "blend_cross_validated_rmse": BLEND_CROSS_VALIDATED_RMSE_SQL,
    }

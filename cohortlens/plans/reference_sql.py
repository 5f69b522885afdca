"""Reference SQL for the queries whose result plain SQL can state exactly.

Each statement runs in DuckDB over views named after the tables (shot_attempts,
allstar_roster, teams) and returns the same rows as the Spark query of the same
name. The tests compare the two. Approximate, sampled and model-fitting queries have
no entry here; their tests use brute-force checks instead.
"""

from __future__ import annotations

# Labels as the study defines them: exact comparisons, never null.
_LABELS = """
    CASE WHEN event_type = 'Made Shot' THEN 1 ELSE 0 END AS shot_outcome,
    CASE WHEN event_type = 'Made Shot' AND shot_type = '3PT Field Goal' THEN 3
         WHEN event_type = 'Made Shot' THEN 2 ELSE 0 END AS shot_value"""

_FLAGGED = f"""
    flagged AS (
        SELECT s.*, {_LABELS},
               CASE WHEN s.player_name IN (SELECT player FROM allstar_roster) THEN 1 ELSE 0 END AS is_all_star
        FROM shot_attempts s
    )"""

_FEATURE_ROWS = """
    fr AS (
        SELECT * FROM shot_attempts
        WHERE action_type IS NOT NULL AND zone_name IS NOT NULL AND zone_range IS NOT NULL
    )"""

_VOCABULARY = f"""
    {_FEATURE_ROWS},
    lv AS (
        SELECT 'action_type' AS col, action_type AS level, count(*) AS n_rows FROM fr GROUP BY 2
        UNION ALL SELECT 'zone_name', zone_name, count(*) FROM fr GROUP BY 2
        UNION ALL SELECT 'zone_range', zone_range, count(*) FROM fr GROUP BY 2
    ),
    vocab AS (
        SELECT col, level, n_rows,
               CAST(row_number() OVER (PARTITION BY col ORDER BY n_rows DESC, level) - 1 AS INTEGER) AS level_index,
               count(*) OVER (PARTITION BY col) AS k,
               CASE col WHEN 'action_type' THEN 0 WHEN 'zone_name' THEN 1 ELSE 2 END AS col_pos
        FROM lv
    ),
    widths AS (SELECT col, col_pos, k - 1 AS width FROM vocab GROUP BY col, col_pos, k),
    offsets AS (
        SELECT col, CAST(coalesce(sum(width) OVER (ORDER BY col_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS INTEGER) AS off
        FROM widths
    ),
    slots AS (
        SELECT CAST(o.off + v.level_index AS INTEGER) AS slot, v.col, v.level, v.col || '_' || v.level AS feature
        FROM vocab v JOIN offsets o USING (col)
        WHERE v.level_index < v.k - 1
    )"""

_SPLIT_KEY = """concat_ws('|', coalesce(CAST(game_id AS VARCHAR), '\\N'), coalesce(CAST(game_event_id AS VARCHAR), '\\N'),
                   coalesce(CAST(epoch_us(loaded_at) AS VARCHAR), '\\N'))"""

_IS_TRAINING = f"""(('0x' || substr(md5('42:' || {_SPLIT_KEY}), 1, 8))::BIGINT % 100) < 80"""

_GAME_DAY = """
    CASE WHEN regexp_full_match(game_date, '\\d{2}-\\d{2}-\\d{4}') THEN CAST(try_strptime(game_date, '%m-%d-%Y') AS DATE)
         WHEN regexp_full_match(game_date, '\\d{4}-\\d{2}-\\d{2}') THEN CAST(try_strptime(game_date, '%Y-%m-%d') AS DATE)
    END"""

_SHOT_COLUMNS = (
    "season_1, season_2, team_id, team_name, player_id, player_name, position_group, position, game_date, "
    "game_id, home_team, away_team, event_type, shot_made, action_type, shot_type, basic_zone, zone_name, "
    "zone_abb, zone_range, loc_x, loc_y, shot_distance, quarter, mins_left, secs_left, game_event_id, loaded_at"
)

REFERENCE_SQL: dict[str, str] = {
    "total_shots": "SELECT count(*) AS n_shots FROM shot_attempts",
    "outcome_counts": f"""
        SELECT count_if(shot_outcome = 1) AS made, count_if(shot_outcome = 0) AS missed
        FROM (SELECT {_LABELS} FROM shot_attempts)""",
    "label_shots": f"SELECT game_id, game_event_id, loaded_at, {_LABELS} FROM shot_attempts",
    "flag_allstar_shots": f"""
        WITH {_FLAGGED}
        SELECT game_id, game_event_id, loaded_at, player_name, is_all_star FROM flagged""",
    "flag_allstar_by_season": """
        SELECT s.game_id, s.game_event_id, s.loaded_at, s.season_1, s.player_name,
               CASE WHEN EXISTS (SELECT 1 FROM allstar_roster r WHERE r.player = s.player_name AND r.year = s.season_1)
                    THEN 1 ELSE 0 END AS is_all_star_season
        FROM shot_attempts s""",
    "distinct_roster_names": "SELECT DISTINCT player FROM allstar_roster",
    "cohort_sizes": f"""
        WITH {_FLAGGED}
        SELECT is_all_star, count(*) AS n_shots FROM flagged GROUP BY is_all_star""",
    "allstar_cohort_rows": f"""
        SELECT {_SHOT_COLUMNS} FROM shot_attempts
        WHERE player_name IN (SELECT player FROM allstar_roster)""",
    "shot_label_summary": f"""
        WITH {_FLAGGED}
        SELECT count(*) AS total_shots, count_if(shot_outcome = 1) AS made_shots,
               count_if(shot_outcome = 0) AS missed_shots, count_if(is_all_star = 1) AS all_star_shots
        FROM flagged""",
    "make_rate_by_zone_and_cohort": f"""
        WITH {_FLAGGED}
        SELECT is_all_star, basic_zone, count(*) AS attempts, count_if(shot_outcome = 1) AS makes,
               CAST(sum(shot_value) AS BIGINT) AS points,
               count_if(shot_outcome = 1) / count(*) AS make_rate,
               CAST(sum(shot_value) AS DOUBLE) / count(*) AS points_per_attempt
        FROM flagged GROUP BY is_all_star, basic_zone""",
    "points_per_shot_by_action_and_cohort": f"""
        WITH {_FLAGGED}
        SELECT is_all_star, action_type, count(*) AS attempts, CAST(sum(shot_value) AS BIGINT) AS points,
               CAST(sum(shot_value) AS DOUBLE) / count(*) AS points_per_attempt
        FROM flagged GROUP BY is_all_star, action_type""",
    "player_shot_summary": f"""
        WITH {_FLAGGED}
        SELECT player_id, count(*) AS attempts, count_if(shot_outcome = 1) AS makes,
               CAST(sum(shot_value) AS BIGINT) AS points,
               count_if(shot_type = '3PT Field Goal') AS three_point_attempts,
               count_if(is_all_star = 1) AS all_star_rows
        FROM flagged GROUP BY player_id""",
    "season_outcome_counts": f"""
        WITH {_FLAGGED}
        SELECT season_1, is_all_star, count(*) AS attempts, count_if(shot_outcome = 1) AS makes,
               CAST(sum(shot_value) AS BIGINT) AS points
        FROM flagged GROUP BY season_1, is_all_star""",
    "unmatched_roster_names": """
        SELECT player, count(*) AS n_records, CAST(min(year) AS INTEGER) AS first_year,
               CAST(max(year) AS INTEGER) AS last_year
        FROM allstar_roster
        WHERE player NOT IN (SELECT player_name FROM shot_attempts WHERE player_name IS NOT NULL)
        GROUP BY player""",
    "team_shot_summary": f"""
        SELECT t.team_id, t.abbreviation, t.team_name, count(*) AS attempts,
               count_if(s.shot_outcome = 1) AS makes, CAST(sum(s.shot_value) AS BIGINT) AS points
        FROM (SELECT team_id, {_LABELS} FROM shot_attempts) s JOIN teams t ON s.team_id = t.team_id
        GROUP BY t.team_id, t.abbreviation, t.team_name""",
    "three_point_share_by_cohort": f"""
        WITH {_FLAGGED}
        SELECT is_all_star, count(*) AS attempts,
               count_if(shot_type = '3PT Field Goal') AS three_point_attempts,
               count_if(shot_type = '3PT Field Goal' AND shot_outcome = 1) AS three_point_makes,
               count_if(shot_type = '3PT Field Goal') / count(*) AS three_point_share,
               CASE WHEN count_if(shot_type = '3PT Field Goal') > 0
                    THEN count_if(shot_type = '3PT Field Goal' AND shot_outcome = 1)
                         / count_if(shot_type = '3PT Field Goal') END AS three_point_make_rate
        FROM flagged GROUP BY is_all_star""",
    "top_scorers": f"""
        SELECT CAST(row_number() OVER (ORDER BY points DESC, player_id) AS INTEGER) AS rank,
               player_id, points, attempts
        FROM (SELECT player_id, CAST(sum(shot_value) AS BIGINT) AS points, count(*) AS attempts
              FROM (SELECT player_id, {_LABELS} FROM shot_attempts) GROUP BY player_id)
        ORDER BY points DESC, player_id LIMIT 10""",
    "game_team_points": f"""
        SELECT game_id, team_id, count(*) AS attempts, count_if(shot_outcome = 1) AS makes,
               CAST(sum(shot_value) AS BIGINT) AS points
        FROM (SELECT game_id, team_id, {_LABELS} FROM shot_attempts) GROUP BY game_id, team_id""",
    "made_flag_agreement": f"""
        SELECT shot_outcome, shot_made, count(*) AS n_rows
        FROM (SELECT shot_made, {_LABELS} FROM shot_attempts) GROUP BY shot_outcome, shot_made""",
    "allstar_selection_counts": """
        SELECT player, count(DISTINCT year) AS n_seasons FROM allstar_roster GROUP BY player""",
    "category_vocabulary": f"""
        WITH {_VOCABULARY}
        SELECT col AS "column", level_index, level, n_rows FROM vocab""",
    "feature_slots": f"""
        WITH {_VOCABULARY}
        SELECT slot, col AS "column", level, feature FROM slots""",
    "index_categories": f"""
        WITH {_VOCABULARY}
        SELECT fr.game_id, fr.game_event_id, fr.loaded_at,
               a.level_index AS action_type_index, z.level_index AS zone_name_index,
               r.level_index AS zone_range_index
        FROM fr
        JOIN vocab a ON a.col = 'action_type' AND a.level = fr.action_type
        JOIN vocab z ON z.col = 'zone_name' AND z.level = fr.zone_name
        JOIN vocab r ON r.col = 'zone_range' AND r.level = fr.zone_range""",
    "encode_features": f"""
        WITH {_VOCABULARY},
        n AS (SELECT count(*) AS n_slots FROM slots),
        active AS (
            SELECT fr.game_id, fr.game_event_id, fr.loaded_at,
                   (SELECT slot FROM slots s WHERE s.col = 'action_type' AND s.level = fr.action_type) AS a,
                   (SELECT slot FROM slots s WHERE s.col = 'zone_name' AND s.level = fr.zone_name) AS z,
                   (SELECT slot FROM slots s WHERE s.col = 'zone_range' AND s.level = fr.zone_range) AS r
            FROM fr
        )
        SELECT game_id, game_event_id, loaded_at,
               list_transform(range(0, (SELECT n_slots FROM n)),
                              lambda i: CASE WHEN i = a OR i = z OR i = r THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS features
        FROM active""",
    "level_coverage_by_cohort": f"""
        WITH {_VOCABULARY}, {_FLAGGED},
        ffr AS (SELECT * FROM flagged
                WHERE action_type IS NOT NULL AND zone_name IS NOT NULL AND zone_range IS NOT NULL),
        cohorts AS (SELECT DISTINCT is_all_star FROM ffr)
        SELECT c.is_all_star, s.feature,
               (SELECT count(*) FROM ffr f WHERE f.is_all_star = c.is_all_star AND
                   ((s.col = 'action_type' AND f.action_type = s.level) OR
                    (s.col = 'zone_name' AND f.zone_name = s.level) OR
                    (s.col = 'zone_range' AND f.zone_range = s.level))) AS n_active
        FROM cohorts c, slots s""",
    "train_test_split": f"""
        SELECT game_id, game_event_id, loaded_at, {_IS_TRAINING} AS is_training FROM shot_attempts""",
    "cohort_split": f"""
        WITH {_FLAGGED}
        SELECT game_id, game_event_id, loaded_at, is_all_star, {_IS_TRAINING} AS is_training FROM flagged""",
    "approx_top_action_types": """
        SELECT action_type, count(*) AS approx_rows FROM shot_attempts
        WHERE action_type IS NOT NULL GROUP BY action_type
        HAVING count(*) >= 0.01 * (SELECT count(*) FROM shot_attempts)""",
    "stream_flag_allstar": f"""
        WITH {_FLAGGED}
        SELECT game_id, game_event_id, loaded_at, player_name, shot_outcome, shot_value, is_all_star FROM flagged""",
    "stream_outcome_counts": f"""
        WITH {_FLAGGED}
        SELECT season_1, is_all_star, count(*) AS attempts, count_if(shot_outcome = 1) AS makes,
               CAST(sum(shot_value) AS BIGINT) AS points
        FROM flagged GROUP BY season_1, is_all_star""",
    "stream_player_points": f"""
        SELECT player_id, count(*) AS attempts, CAST(sum(shot_value) AS BIGINT) AS points
        FROM (SELECT player_id, {_LABELS} FROM shot_attempts) GROUP BY player_id""",
    "stream_curate_shots": f"""
        SELECT {_SHOT_COLUMNS} FROM shot_attempts
        QUALIFY row_number() OVER (PARTITION BY game_id, game_event_id ORDER BY loaded_at DESC) = 1""",
    "stream_late_arrivals": f"""
        WITH d AS (
            SELECT game_id, game_event_id, loaded_at, {_GAME_DAY} AS game_day FROM shot_attempts
        ),
        l AS (
            SELECT *, CAST(epoch_us(loaded_at) // 86400000000 - (epoch(game_day) // 86400) AS INTEGER) AS days_late
            FROM d WHERE game_day IS NOT NULL
        )
        SELECT game_id, game_event_id, loaded_at, game_day, days_late, count(*) AS n_rows
        FROM l WHERE days_late > 3
        GROUP BY game_id, game_event_id, loaded_at, game_day, days_late""",
    "stream_daily_outcome_counts": f"""
        WITH d AS (
            SELECT loaded_at, {_GAME_DAY} AS game_day, {_LABELS} FROM shot_attempts
        )
        SELECT game_day, count(*) AS attempts, count_if(shot_outcome = 1) AS makes
        FROM d
        WHERE game_day IS NOT NULL
          AND epoch_us(loaded_at) < (CAST(epoch(game_day) AS BIGINT) // 86400 + 8) * 86400000000
        GROUP BY game_day""",
    "make_rate_by_distance_and_cohort": f"""
        WITH {_FLAGGED},
        banded AS (
            SELECT *, CASE WHEN shot_distance BETWEEN 0 AND 3 THEN '00-03 ft'
                           WHEN shot_distance BETWEEN 4 AND 9 THEN '04-09 ft'
                           WHEN shot_distance BETWEEN 10 AND 15 THEN '10-15 ft'
                           WHEN shot_distance BETWEEN 16 AND 22 THEN '16-22 ft'
                           WHEN shot_distance >= 23 THEN '23+ ft' END AS distance_band
            FROM flagged
        )
        SELECT is_all_star, distance_band, count(*) AS attempts, count_if(shot_outcome = 1) AS makes,
               CAST(sum(shot_value) AS BIGINT) AS points,
               count_if(shot_outcome = 1) / count(*) AS make_rate,
               CAST(sum(shot_value) AS DOUBLE) / count(*) AS points_per_attempt
        FROM banded GROUP BY is_all_star, distance_band""",
    "period_outcome_counts": f"""
        WITH {_FLAGGED}
        SELECT quarter, is_all_star, count(*) AS attempts, count_if(shot_outcome = 1) AS makes,
               CAST(sum(shot_value) AS BIGINT) AS points, count_if(shot_outcome = 1) / count(*) AS make_rate
        FROM flagged GROUP BY quarter, is_all_star""",
    "correction_summary": f"""
        WITH per_shot AS (
            SELECT min(season_1) AS season_1, count(*) AS n, count(DISTINCT loaded_at) AS versions,
                   max(shot_outcome) <> min(shot_outcome) AS flipped
            FROM (SELECT season_1, game_id, game_event_id, loaded_at, {_LABELS} FROM shot_attempts)
            GROUP BY game_id, game_event_id
        )
        SELECT season_1, CAST(sum(n) AS BIGINT) AS delivered_rows, count(*) AS shots,
               count_if(versions > 1) AS corrected_shots, count_if(flipped) AS flipped_outcomes
        FROM per_shot GROUP BY season_1""",
    "zone_make_rate_difference": f"""
        WITH {_FLAGGED},
        per AS (
            SELECT basic_zone,
                   count_if(is_all_star = 1) AS a1, count_if(is_all_star = 1 AND shot_outcome = 1) AS m1,
                   count_if(is_all_star = 0) AS a0, count_if(is_all_star = 0 AND shot_outcome = 1) AS m0
            FROM flagged GROUP BY basic_zone
        ),
        r AS (
            SELECT *, CASE WHEN a1 > 0 THEN m1 / a1 END AS r1, CASE WHEN a0 > 0 THEN m0 / a0 END AS r0,
                   (m1 + m0) / (a1 + a0) AS pooled
            FROM per
        )
        SELECT basic_zone, a1 AS attempts_all_star, r1 AS make_rate_all_star, a0 AS attempts_other,
               r0 AS make_rate_other, r1 - r0 AS difference,
               CASE WHEN a1 > 0 AND a0 > 0 AND pooled > 0 AND pooled < 1
                    THEN (r1 - r0) / sqrt(pooled * (1 - pooled) * (1.0 / a1 + 1.0 / a0)) END AS z
        FROM r""",
    "player_name_variants": """
        WITH per_name AS (
            SELECT player_id, player_name, count(*) AS n_rows FROM shot_attempts GROUP BY player_id, player_name
        ),
        spellings AS (SELECT player_id, count(*) AS n_spellings FROM per_name GROUP BY player_id)
        SELECT p.player_id, p.player_name, p.n_rows, s.n_spellings
        FROM per_name p JOIN spellings s USING (player_id)
        WHERE s.n_spellings > 1""",
    "roster_match_candidates": """
        WITH unmatched AS (
            SELECT DISTINCT player FROM allstar_roster
            WHERE player NOT IN (SELECT player_name FROM shot_attempts WHERE player_name IS NOT NULL)
        ),
        names AS (
            SELECT player_name, count(*) AS n_rows FROM shot_attempts
            WHERE player_name IS NOT NULL GROUP BY player_name
        ),
        keyed AS (
            SELECT player_name, n_rows,
                   regexp_replace(regexp_replace(regexp_replace(rtrim(player_name), '.\\pM+', '', 'g'),
                                                 '[^\\x00-\\x7F]', '', 'g'), '\\?', '', 'g') AS k
            FROM names
        ),
        roster_keys AS (
            SELECT player, 'accents' AS rule,
                   regexp_replace(regexp_replace(regexp_replace(rtrim(player), '.\\pM+', '', 'g'),
                                                 '[^\\x00-\\x7F]', '', 'g'), '\\?', '', 'g') AS k
            FROM unmatched
            UNION ALL
            SELECT player, 'stray_capital',
                   regexp_replace(regexp_replace(regexp_replace(
                       rtrim(regexp_replace(player, '([a-z])[A-Z]$', '\\1')), '.\\pM+', '', 'g'),
                       '[^\\x00-\\x7F]', '', 'g'), '\\?', '', 'g')
            FROM unmatched
        )
        SELECT r.player, n.player_name AS candidate, n.n_rows, min(r.rule) AS rule
        FROM roster_keys r JOIN keyed n ON r.k = n.k
        GROUP BY r.player, n.player_name, n.n_rows""",
    "allstar_gap_decomposition": f"""
        WITH {_FLAGGED},
        k AS (
            SELECT action_type, zone_name, zone_range,
                   count(*) FILTER (is_all_star = 1) AS na, count(*) FILTER (is_all_star = 0) AS no,
                   avg(shot_value) FILTER (is_all_star = 1) AS pa, avg(shot_value) FILTER (is_all_star = 0) AS po,
                   sum(shot_value) AS points
            FROM flagged
            WHERE action_type IS NOT NULL AND zone_name IS NOT NULL AND zone_range IS NOT NULL
            GROUP BY ALL
        ),
        t AS (SELECT nullif(sum(na), 0) AS ta, nullif(sum(no), 0) AS tt, sum(points) / sum(na + no) AS m FROM k)
        SELECT action_type, zone_name, zone_range, na AS attempts_all_star, no AS attempts_other,
               pa AS points_per_shot_all_star, po AS points_per_shot_other,
               (na / ta - no / tt) * ((coalesce(pa, po) + coalesce(po, pa)) / 2 - m) AS selection_effect,
               (coalesce(pa, po) - coalesce(po, pa)) * (na / ta + no / tt) / 2 AS making_effect
        FROM k, t""",
    "allstar_flag_audit": f"""
        WITH {_FLAGGED},
        s AS (
            SELECT player_id, is_all_star,
                   CAST(player_id IN (SELECT player_id FROM allstar_selections) AS INTEGER) AS is_selected
            FROM flagged
        )
        SELECT player_id, is_selected, count(*) AS n_shots, count(*) FILTER (is_all_star = 1) AS n_flagged,
               count(*) FILTER (is_all_star <> is_selected) AS n_wrong
        FROM s GROUP BY player_id, is_selected HAVING is_selected = 1 OR n_flagged > 0""",
    "court_value_map": f"""
        WITH {_FLAGGED},
        c AS (
            SELECT CAST(floor(loc_x) AS INTEGER) AS x, CAST(floor(loc_y) AS INTEGER) AS y, is_all_star, shot_value
            FROM flagged WHERE isfinite(loc_x) AND isfinite(loc_y)
        ),
        spots AS (SELECT DISTINCT x AS cell_x, y AS cell_y FROM c)
        SELECT cell_x, cell_y, count(*) FILTER (is_all_star = 1) AS attempts_all_star,
               count(*) FILTER (is_all_star = 0) AS attempts_other,
               avg(shot_value) FILTER (is_all_star = 1) AS points_per_shot_all_star,
               avg(shot_value) FILTER (is_all_star = 0) AS points_per_shot_other,
               avg(shot_value) FILTER (is_all_star = 1) - avg(shot_value) FILTER (is_all_star = 0) AS difference
        FROM spots JOIN c ON x BETWEEN cell_x - 2 AND cell_x + 2 AND y BETWEEN cell_y - 2 AND cell_y + 2
        GROUP BY cell_x, cell_y""",
    "streak_shooting": f"""
        WITH latest AS (
            SELECT *, {_LABELS} FROM shot_attempts
            QUALIFY row_number() OVER (PARTITION BY game_id, game_event_id ORDER BY loaded_at DESC) = 1
        ),
        s AS (
            SELECT player_id, game_id, shot_outcome AS now,
                   lag(shot_outcome) OVER (PARTITION BY player_id, game_id ORDER BY game_event_id) AS before
            FROM latest
        ),
        g AS (
            SELECT player_id, count(*) FILTER (before = 1) AS am, count(*) FILTER (before = 1 AND now = 1) AS mm,
                   count(*) FILTER (before = 0) AS ai, count(*) FILTER (before = 0 AND now = 1) AS mi,
                   sum(now) * (sum(now) - 1) / count(*) AS expected
            FROM s GROUP BY player_id, game_id
        )
        SELECT player_id, CAST(sum(am) AS BIGINT) AS after_make, CAST(sum(mm) AS BIGINT) AS makes_after_make,
               CAST(sum(ai) AS BIGINT) AS after_miss, CAST(sum(mi) AS BIGINT) AS makes_after_miss,
               sum(expected) AS expected_makes_after_make
        FROM g GROUP BY player_id HAVING sum(am + ai) > 0""",
    "season_totals_as_known": f"""
        WITH v AS (
            SELECT DISTINCT game_id, game_event_id, season_1, make_timestamp(epoch_us(loaded_at)) AS since, {_LABELS}
            FROM shot_attempts
        ),
        months AS (
            SELECT unnest(generate_series(date_trunc('month', min(since)) + INTERVAL 1 MONTH,
                                          date_trunc('month', max(since)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS t
            FROM v
        ),
        known AS (
            SELECT t, season_1, shot_outcome, shot_value FROM months JOIN v ON since < t
            QUALIFY row_number() OVER (PARTITION BY t, game_id, game_event_id ORDER BY since DESC) = 1
        )
        SELECT CAST(t AS DATE) AS as_of, season_1, count(*) AS shots, CAST(sum(shot_outcome) AS BIGINT) AS makes,
               CAST(sum(shot_value) AS BIGINT) AS points
        FROM known GROUP BY t, season_1""",
    "allstar_lookalikes": f"""
        WITH {_FEATURE_ROWS},
        c AS (
            SELECT player_id, action_type, zone_name, zone_range, count(*)::DOUBLE AS n,
                   player_id IN (SELECT player_id FROM allstar_selections) AS star
            FROM fr GROUP BY ALL
        ),
        size AS (SELECT player_id, star, sum(n) AS attempts, sum(n * n) AS squares FROM c GROUP BY ALL),
        pairs AS (
            SELECT a.player_id, b.player_id AS known, sum(a.n * b.n) AS product
            FROM c a JOIN c b USING (action_type, zone_name, zone_range) WHERE NOT a.star AND b.star GROUP BY ALL
        ),
        s AS (
            SELECT p.player_id, known, product / sqrt(a.squares * b.squares) AS similarity
            FROM pairs p JOIN size a ON a.player_id = p.player_id JOIN size b ON b.player_id = known
        ),
        best AS (SELECT player_id, max(similarity) AS similarity FROM s GROUP BY player_id)
        SELECT size.player_id, CAST(attempts AS BIGINT) AS attempts,
               (SELECT min(known) FROM s WHERE s.player_id = size.player_id AND s.similarity >= best.similarity - 1e-9) AS most_alike,
               coalesce(best.similarity, 0) AS similarity
        FROM size LEFT JOIN best USING (player_id) WHERE NOT star""",
}

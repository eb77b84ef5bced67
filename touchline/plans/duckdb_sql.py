"""Reference SQL (DuckDB dialect) for the jobs in :mod:`touchline.plans.jobs`.

Each constant states, in plain SQL over the raw tables registered as views under
their own names, what one job returns.  The test-suite runs them in DuckDB and
compares the results with the Spark jobs; they are independent formulations,
not used by the jobs themselves.  The score uses integer arithmetic in
millionths so that it is exact in DuckDB too.
"""

from __future__ import annotations

# A raw row's document: NULL unless the text is exactly one JSON object.
_DOC = "CASE WHEN json_valid(raw_data) AND json_type(raw_data::JSON) = 'OBJECT' THEN raw_data::JSON END"


# Timestamps are returned as plain UTC timestamps, as Spark returns them.
def _utc(expr: str) -> str:
    return f"timezone('UTC', {expr})"


def _docs(table: str) -> str:
    return f"SELECT source_file, {_utc('snapshot_at')} AS snapshot_at, raw_data, {_DOC} AS doc FROM {table}"


def _int(expr: str, path: str) -> str:
    return f"TRY_CAST(json_extract_string({expr}, '{path}') AS BIGINT)"


def _str(expr: str, path: str) -> str:
    return f"json_extract_string({expr}, '{path}')"


def _ts(expr: str, path: str) -> str:
    return _utc(f"TRY_CAST(json_extract_string({expr}, '{path}') AS TIMESTAMPTZ)")


def _errors_present(doc: str) -> str:
    e = f"json_extract({doc}, '$.errors')"
    return (
        f"({e} IS NOT NULL AND NOT ({e}::VARCHAR IN ('null', '[]', '{{}}', '\"\"', 'false', '0') "
        f"OR (json_type({e}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST({e}::VARCHAR AS DOUBLE) = 0)))"
    )


_STANDINGS_FIELDS = [
    ("rank", "$.rank", "int"), ("team_id", "$.team.id", "int"), ("team_name", "$.team.name", "str"),
    ("points", "$.points", "int"), ("goals_diff", "$.goalsDiff", "int"), ("played", "$.all.played", "int"),
    ("wins", "$.all.win", "int"), ("draws", "$.all.draw", "int"), ("losses", "$.all.lose", "int"),
    ("goals_for", "$.all.goals.for", "int"), ("goals_against", "$.all.goals.against", "int"),
    ("home_wins", "$.home.win", "int"), ("home_draws", "$.home.draw", "int"), ("home_losses", "$.home.lose", "int"),
    ("away_wins", "$.away.win", "int"), ("away_draws", "$.away.draw", "int"), ("away_losses", "$.away.lose", "int"),
    ("form", "$.form", "str"), ("updated_at", "$.update", "ts"),
]
_FIXTURE_FIELDS = [
    ("fixture_id", "$.fixture.id", "int"), ("fixture_date", "$.fixture.date", "ts"),
    ("status_short", "$.fixture.status.short", "str"), ("home_team_id", "$.teams.home.id", "int"),
    ("home_team_name", "$.teams.home.name", "str"), ("away_team_id", "$.teams.away.id", "int"),
    ("away_team_name", "$.teams.away.name", "str"), ("home_goals", "$.goals.home", "int"),
    ("away_goals", "$.goals.away", "int"), ("fulltime_home_goals", "$.score.fulltime.home", "int"),
    ("fulltime_away_goals", "$.score.fulltime.away", "int"), ("competition_name", "$.league.name", "str"),
]
_TYPED = {"int": _int, "str": _str, "ts": _ts}


def _fields(fields) -> str:
    return ",\n  ".join(f"{_TYPED[kind]('e.value', path)} AS {name}" for name, path, kind in fields)


def _staged(table: str, items_path: str, header: str, fields) -> str:
    return f"""
SELECT {header}
  {_fields(fields)},
  d.source_file, d.snapshot_at, CAST(e.key AS INTEGER) AS item_pos, d.raw_data
FROM ({_docs(table)}) d, json_each(json_extract(d.doc, '{items_path}')) e
WHERE d.doc IS NOT NULL AND json_type(json_extract(d.doc, '{items_path}')) = 'ARRAY'
"""


_STANDINGS_HEADER = f"""{_str('d.doc', '$.parameters.league')} AS league_id,
  {_str('d.doc', '$.parameters.season')} AS season,
  {_str('d.doc', '$.response[0].league.country')} AS country,
  {_str('d.doc', '$.response[0].league.name')} AS competition_name,
  {_int('d.doc', '$.response[0].league.season')} AS competition_season,
 """
_FIXTURE_HEADER = f"""{_str('d.doc', '$.parameters.league')} AS league_id,
  {_str('d.doc', '$.parameters.season')} AS season,
 """

# Staged rows with the raw text kept for tie-breaks (dropped by the public views).
STAGED_STANDINGS = _staged("standings_raw", "$.response[0].league.standings[0]", _STANDINGS_HEADER, _STANDINGS_FIELDS)
STAGED_FIXTURES = _staged("fixtures_raw", "$.response", _FIXTURE_HEADER, _FIXTURE_FIELDS)

_STANDINGS_COLS = (
    "league_id, season, country, competition_name, competition_season, "
    + ", ".join(name for name, _, _ in _STANDINGS_FIELDS)
    + ", source_file, snapshot_at, item_pos"
)
_FIXTURE_COLS = (
    "league_id, season, " + ", ".join(name for name, _, _ in _FIXTURE_FIELDS) + ", source_file, snapshot_at, item_pos"
)
_NEWEST_COPY = "snapshot_at DESC, source_file DESC, item_pos ASC, raw_data DESC"

STAGE_STANDINGS_SQL = f"SELECT {_STANDINGS_COLS} FROM ({STAGED_STANDINGS})"
STAGE_FIXTURES_SQL = f"SELECT {_FIXTURE_COLS} FROM ({STAGED_FIXTURES})"

ERROR_GATE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, source_file, snapshot_at,
  (doc IS NOT NULL AND NOT {_errors_present('doc')}) AS accepted,
  CASE WHEN doc IS NULL THEN 'unparseable' WHEN {_errors_present('doc')} THEN 'errors' END AS reason
FROM ({_docs(t)})"""
    for t in ("standings_raw", "fixtures_raw", "league_catalogue_raw")
)

COMPLETED_FIXTURES_SQL = f"SELECT * FROM ({STAGE_FIXTURES_SQL}) WHERE status_short IN ('FT', 'AET', 'PEN')"

UNPLAYED_FIXTURES_SQL = f"""
SELECT DISTINCT fixture_id, fixture_date, competition_name, home_team_id, home_team_name, away_team_id, away_team_name
FROM ({STAGE_FIXTURES_SQL}) WHERE status_short IN ('NS', 'TBD', 'PST', 'CANC')"""

FIXTURE_LATEST_STATE_SQL = f"""
SELECT fixture_id, league_id, season, fixture_date, status_short, home_team_id, home_team_name, away_team_id,
  away_team_name, home_goals, away_goals, competition_name, source_file, snapshot_at
FROM ({STAGED_FIXTURES}) WHERE fixture_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fixture_id ORDER BY {_NEWEST_COPY}) = 1"""

NEWEST_SNAPSHOT_SQL = f"""
WITH s AS (SELECT * FROM ({STAGE_STANDINGS_SQL}) WHERE competition_name = 'Premier Division')
SELECT league_id, season, country, competition_name, team_id, team_name, rank, points, updated_at,
  source_file, snapshot_at, item_pos
FROM s WHERE updated_at = (SELECT max(updated_at) FROM s)"""

LATEST_UPDATE_SQL = f"""
WITH s AS (SELECT * FROM ({STAGE_STANDINGS_SQL}) WHERE competition_name IS NOT NULL),
m AS (SELECT competition_name, max(updated_at) AS max_updated_at FROM s GROUP BY competition_name)
SELECT m.competition_name, m.max_updated_at,
  (SELECT count(DISTINCT s.team_id) FROM s WHERE s.competition_name = m.competition_name
     AND s.updated_at = m.max_updated_at) AS teams_at_max
FROM m"""

def _half_up_2(n: str, d: str, width: int) -> str:
    """n / d to 2 places, half away from zero, in integer arithmetic; NULL when d is 0 or NULL."""
    return (
        f"CASE WHEN ({d}) > 0 THEN ((sign({n}) * ((200 * abs({n})::HUGEINT + ({d})) // (2 * ({d}))))"
        f"::DECIMAL(38,0) * 0.01::DECIMAL(3,2))::DECIMAL({width},2) END"
    )


_PPG = _half_up_2("points", "played", 15)

TEAM_PERFORMANCE_SQL = f"""
WITH s AS (SELECT * FROM ({STAGED_STANDINGS}) WHERE competition_name = 'Premier Division'),
n AS (SELECT * FROM s WHERE updated_at = (SELECT max(updated_at) FROM s)),
d AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY {_NEWEST_COPY}) = 1)
SELECT season, country, competition_name, team_id, team_name, rank, points, played, wins, draws, losses,
  goals_for, goals_against, goals_diff, home_wins, home_draws, home_losses, away_wins, away_draws, away_losses,
  form, {_PPG} AS points_per_game, updated_at, TIMESTAMP '2026-07-01 00:00:00' AS loaded_at
FROM d"""

TEAM_PERFORMANCE_ALL_COMPETITIONS_SQL = f"""
WITH s AS (SELECT * FROM ({STAGED_STANDINGS}) WHERE competition_name IS NOT NULL),
m AS (SELECT competition_name, max(updated_at) AS m FROM s GROUP BY competition_name),
n AS (SELECT s.* FROM s JOIN m ON s.competition_name = m.competition_name AND s.updated_at = m.m),
d AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY competition_name, team_id ORDER BY {_NEWEST_COPY}) = 1)
SELECT competition_name, team_id, season, country, team_name, rank, points, played, goals_for, goals_against,
  goals_diff, form, {_PPG} AS points_per_game, updated_at, TIMESTAMP '2026-07-01 00:00:00' AS loaded_at
FROM d"""

_LATEST_PER_TEAM = f"""
SELECT * FROM ({STAGED_STANDINGS})
QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY updated_at DESC NULLS FIRST, points DESC NULLS FIRST,
  goals_diff DESC NULLS FIRST, {_NEWEST_COPY}) = 1"""

LATEST_PER_TEAM_SQL = f"""
SELECT team_id, league_id, season, competition_name, team_name, points, played, goals_diff, home_wins,
  home_draws, home_losses, away_wins, away_draws, away_losses, form, updated_at, source_file, snapshot_at, item_pos
FROM ({_LATEST_PER_TEAM})"""


def _millionths(n: str, d: str) -> str:
    """n / d in millionths, rounded half away from zero; 0 when undefined (d > 0 assumed)."""
    return (
        f"COALESCE(CASE WHEN ({d}) > 0 THEN sign({n}) * ((2 * abs({n})::HUGEINT * 1000000 + ({d})) "
        f"// (2 * ({d}))) END, 0)"
    )


_FEATURES_MILLIONTHS = f"""
WITH f AS ({UNPLAYED_FIXTURES_SQL}),
t AS (SELECT * FROM ({_LATEST_PER_TEAM}) WHERE team_id IS NOT NULL)
SELECT f.*,
  COALESCE(h.points, 0) AS home_points, COALESCE(a.points, 0) AS away_points,
  {_millionths('h.points', 'h.played')} AS hp, {_millionths('a.points', 'a.played')} AS ap,
  {_millionths('h.goals_diff', 'h.played')} AS hg, {_millionths('a.goals_diff', 'a.played')} AS ag,
  {_millionths('h.home_wins', 'h.home_wins + h.home_draws + h.home_losses')} AS hw,
  {_millionths('a.away_wins', 'a.away_wins + a.away_draws + a.away_losses')} AS aw,
  COALESCE(h.form, '') AS home_form, COALESCE(a.form, '') AS away_form
FROM f LEFT JOIN t h ON f.home_team_id = h.team_id LEFT JOIN t a ON f.away_team_id = a.team_id"""


def _dec(m: str) -> str:
    return f"(({m})::DECIMAL(38,0) * 0.000001::DECIMAL(7,6))::DECIMAL(18,6)"


_KEY = "fixture_id, fixture_date, competition_name, home_team_id, home_team_name, away_team_id, away_team_name"

MATCH_FEATURES_SQL = f"""
SELECT {_KEY}, home_points, away_points,
  {_dec('hp')} AS home_points_per_game, {_dec('ap')} AS away_points_per_game,
  {_dec('hg')} AS home_goal_diff_per_game, {_dec('ag')} AS away_goal_diff_per_game,
  {_dec('hw')} AS home_home_win_rate, {_dec('aw')} AS away_away_win_rate, home_form, away_form
FROM ({_FEATURES_MILLIONTHS})"""

_EDGE = f"""
SELECT *, 10 * (hp - ap) + 6 * (hg - ag) + 8 * (hw - aw) AS e FROM ({_FEATURES_MILLIONTHS})"""

BIAS_SCORES_SQL = f"""
SELECT {_KEY}, {_dec('50000000 + e')} AS home_bias, {_dec('50000000 - e')} AS away_bias FROM ({_EDGE})"""

MATCH_PREDICTION_SQL = f"""
WITH d AS (SELECT *, greatest(20, least(35, (3050000000 - 30 * abs(e)) // 100000000)) AS draw_index FROM ({_EDGE})),
h AS (SELECT *, greatest(15, least(70, ((100 - draw_index) * (50000000 + e) + 50000000) // 100000000))
  AS home_win_index FROM d),
w AS (SELECT *, greatest(15, 100 - home_win_index - draw_index) AS away_win_index FROM h)
SELECT {_KEY}, home_points, away_points,
  {_dec('hp')} AS home_points_per_game, {_dec('ap')} AS away_points_per_game,
  {_dec('hg')} AS home_goal_diff_per_game, {_dec('ag')} AS away_goal_diff_per_game,
  {_dec('hw')} AS home_home_win_rate, {_dec('aw')} AS away_away_win_rate, home_form, away_form,
  home_win_index::INTEGER AS home_win_index, draw_index::INTEGER AS draw_index,
  away_win_index::INTEGER AS away_win_index,
  CASE WHEN home_win_index >= draw_index AND home_win_index >= away_win_index THEN 'HOME'
       WHEN draw_index >= home_win_index AND draw_index >= away_win_index THEN 'DRAW' ELSE 'AWAY' END
    AS suggested_pick,
  TIMESTAMP '2026-07-01 00:00:00' AS loaded_at
FROM w"""

QUALITY_UNIQUE_SQL = f"""
SELECT fixture_id, count(*) AS occurrences FROM ({MATCH_PREDICTION_SQL})
WHERE fixture_id IS NOT NULL GROUP BY fixture_id HAVING count(*) > 1"""

STANDINGS_HISTORY_SQL = f"""
WITH s AS (SELECT * FROM ({STAGED_STANDINGS})
  WHERE league_id IS NOT NULL AND season IS NOT NULL AND team_id IS NOT NULL AND updated_at IS NOT NULL)
SELECT league_id, season, team_id, updated_at, competition_name, team_name, rank, points, played, goals_diff, form,
  count(DISTINCT source_file) OVER (PARTITION BY league_id, season, team_id, updated_at) AS snapshots
FROM s
QUALIFY row_number() OVER (PARTITION BY league_id, season, team_id, updated_at ORDER BY {_NEWEST_COPY}) = 1"""

RANK_CHANGES_SQL = f"""
SELECT league_id, season, team_id, updated_at, rank, points,
  lag(rank) OVER w AS previous_rank, lag(points) OVER w AS previous_points,
  lag(rank) OVER w - rank AS rank_change
FROM ({STANDINGS_HISTORY_SQL})
WINDOW w AS (PARTITION BY league_id, season, team_id ORDER BY updated_at)"""

STANDINGS_AS_OF_SQL = f"""
SELECT league_id, season, team_id, updated_at, rank, points, played, goals_diff, form
FROM ({STANDINGS_HISTORY_SQL}) WHERE updated_at <= TIMESTAMP '2024-06-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY league_id, season, team_id ORDER BY updated_at DESC) = 1"""

TABLE_FROM_RESULTS_SQL = f"""
WITH l AS ({FIXTURE_LATEST_STATE_SQL}),
g AS (SELECT * FROM l WHERE status_short IN ('FT', 'AET', 'PEN') AND league_id IS NOT NULL AND season IS NOT NULL
  AND home_team_id IS NOT NULL AND away_team_id IS NOT NULL AND home_goals IS NOT NULL AND away_goals IS NOT NULL),
r AS (SELECT league_id, season, home_team_id AS team_id, home_goals AS gf, away_goals AS ga FROM g
      UNION ALL SELECT league_id, season, away_team_id, away_goals, home_goals FROM g)
SELECT league_id, season, team_id, count(*) AS played, count(*) FILTER (WHERE gf > ga) AS wins,
  count(*) FILTER (WHERE gf = ga) AS draws, count(*) FILTER (WHERE gf < ga) AS losses,
  sum(gf)::BIGINT AS goals_for, sum(ga)::BIGINT AS goals_against, (sum(gf) - sum(ga))::BIGINT AS goal_diff,
  (3 * count(*) FILTER (WHERE gf > ga) + count(*) FILTER (WHERE gf = ga)) AS points
FROM r GROUP BY league_id, season, team_id"""

DUPLICATE_SNAPSHOTS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, sha256(raw_data) AS content_sha256, count(*) AS copies,
  count(DISTINCT source_file) AS paths, {_utc('min(snapshot_at)')} AS first_snapshot_at,
  {_utc('max(snapshot_at)')} AS last_snapshot_at
FROM {t} GROUP BY raw_data HAVING count(*) >= 2"""
    for t in ("standings_raw", "fixtures_raw", "league_catalogue_raw")
)

SNAPSHOT_PATH_PARTS_SQL = """
WITH p AS (
  SELECT source_file, timezone('UTC', min(snapshot_at)) AS lo, timezone('UTC', max(snapshot_at)) AS hi FROM (
    SELECT source_file, snapshot_at FROM standings_raw UNION ALL SELECT source_file, snapshot_at FROM fixtures_raw
    UNION ALL SELECT source_file, snapshot_at FROM league_catalogue_raw) GROUP BY source_file),
q AS (SELECT *, regexp_extract(source_file, '([^/]*)$', 1) AS fname,
  NULLIF(regexp_extract(source_file, '([^/]+)/[^/]*$', 1), '') AS dataset FROM p),
r AS (SELECT *, try_strptime(NULLIF(regexp_extract(fname, '^([0-9]{8}T[0-9]{6}Z)_(.+)\\.json$', 1), ''),
  '%Y%m%dT%H%M%SZ')::TIMESTAMP AS st, regexp_extract(fname, '^([0-9]{8}T[0-9]{6}Z)_(.+)\\.json$', 2) AS nm FROM q)
SELECT source_file, dataset, st AS stamp_at,
  CASE WHEN st IS NOT NULL AND nm <> '' THEN nm END AS name,
  CASE WHEN st IS NOT NULL THEN st = lo AND st = hi END AS matches_snapshot_at
FROM r"""

_ACCEPTED_CATALOGUE = f"""
SELECT * FROM ({_docs('league_catalogue_raw')}) WHERE doc IS NOT NULL AND NOT {_errors_present('doc')}"""

CATALOGUE_LEAGUES_SQL = f"""
SELECT d.source_file, d.snapshot_at, CAST(e.key AS INTEGER) AS item_pos,
  {_str('d.doc', '$.parameters.country')} AS country_param, {_str('d.doc', '$.parameters.season')} AS season_param,
  {_int('e.value', '$.league.id')} AS league_id, {_str('e.value', '$.league.name')} AS league_name,
  {_str('e.value', '$.league.type')} AS league_type, {_str('e.value', '$.country.name')} AS country_name,
  CAST(CASE WHEN json_type(json_extract(e.value, '$.seasons')) = 'ARRAY'
    THEN json_array_length(json_extract(e.value, '$.seasons')) ELSE 0 END AS INTEGER) AS seasons
FROM ({_ACCEPTED_CATALOGUE}) d, json_each(json_extract(d.doc, '$.response')) e
WHERE json_type(json_extract(d.doc, '$.response')) = 'ARRAY'"""

_CHOSEN_CATALOGUE = f"""
SELECT {_str('doc', '$.parameters.country')} AS cp, {_str('doc', '$.parameters.season')} AS sp, doc
FROM ({_ACCEPTED_CATALOGUE})
QUALIFY row_number() OVER (PARTITION BY cp, sp ORDER BY snapshot_at DESC, source_file DESC, raw_data DESC) = 1"""

_RESOLVED = f"""
WITH w AS (SELECT DISTINCT country, league_name, season FROM wanted_leagues),
c AS ({_CHOSEN_CATALOGUE}),
i AS (SELECT c.cp, c.sp, CAST(e.key AS INTEGER) AS pos, {_int('e.value', '$.league.id')} AS league_id,
        {_str('e.value', '$.league.name')} AS matched_name
      FROM c, json_each(json_extract(c.doc, '$.response')) e
      WHERE json_type(json_extract(c.doc, '$.response')) = 'ARRAY'),
m AS (SELECT w.country, w.league_name, w.season, i.league_id, i.matched_name, i.pos
      FROM w JOIN i ON i.cp = w.country AND i.sp = CAST(w.season AS VARCHAR) AND lower(i.matched_name) = lower(w.league_name)
      QUALIFY row_number() OVER (PARTITION BY w.country, w.league_name, w.season ORDER BY i.pos) = 1)
"""

RESOLVE_LEAGUES_SQL = _RESOLVED + "SELECT country, league_name, season, league_id, matched_name FROM m"

UNRESOLVED_LEAGUES_SQL = _RESOLVED + """
SELECT w.country, w.league_name, w.season,
  CASE WHEN NOT EXISTS (SELECT 1 FROM c WHERE c.cp = w.country AND c.sp = CAST(w.season AS VARCHAR))
       THEN 'no_catalogue' ELSE 'no_match' END AS reason
FROM w WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.country = w.country AND m.league_name = w.league_name
  AND m.season = w.season)"""

STANDINGS_SANITY_CHECKS_SQL = f"""
WITH s AS ({STAGE_STANDINGS_SQL})
SELECT 'played' AS rule, count(*) FILTER (WHERE played <> wins + draws + losses) AS violations,
  count(*) FILTER (WHERE played IS NULL OR wins IS NULL OR draws IS NULL OR losses IS NULL) AS skipped FROM s
UNION ALL SELECT 'points', count(*) FILTER (WHERE points <> 3 * wins + draws),
  count(*) FILTER (WHERE points IS NULL OR wins IS NULL OR draws IS NULL) FROM s
UNION ALL SELECT 'goal_diff', count(*) FILTER (WHERE goals_diff <> goals_for - goals_against),
  count(*) FILTER (WHERE goals_diff IS NULL OR goals_for IS NULL OR goals_against IS NULL) FROM s
UNION ALL SELECT 'venue_wins', count(*) FILTER (WHERE wins <> home_wins + away_wins),
  count(*) FILTER (WHERE wins IS NULL OR home_wins IS NULL OR away_wins IS NULL) FROM s
UNION ALL SELECT 'venue_draws', count(*) FILTER (WHERE draws <> home_draws + away_draws),
  count(*) FILTER (WHERE draws IS NULL OR home_draws IS NULL OR away_draws IS NULL) FROM s
UNION ALL SELECT 'venue_losses', count(*) FILTER (WHERE losses <> home_losses + away_losses),
  count(*) FILTER (WHERE losses IS NULL OR home_losses IS NULL OR away_losses IS NULL) FROM s"""

FIXTURE_SANITY_CHECKS_SQL = f"""
WITH f AS ({STAGE_FIXTURES_SQL})
SELECT 'missing_id' AS rule, count(*) FILTER (WHERE fixture_id IS NULL) AS violations FROM f
UNION ALL SELECT 'missing_team', count(*) FILTER (WHERE home_team_id IS NULL OR away_team_id IS NULL) FROM f
UNION ALL SELECT 'same_team', count(*) FILTER (WHERE home_team_id = away_team_id) FROM f
UNION ALL SELECT 'completed_without_goals', count(*) FILTER (WHERE status_short IN ('FT', 'AET', 'PEN')
  AND (home_goals IS NULL OR away_goals IS NULL)) FROM f
UNION ALL SELECT 'unplayed_with_goals', count(*) FILTER (WHERE status_short IN ('NS', 'TBD', 'PST', 'CANC')
  AND (home_goals IS NOT NULL OR away_goals IS NOT NULL)) FROM f"""

_ACCEPTED = f"(doc IS NOT NULL AND NOT {_errors_present('doc')})"
_DATASET = "NULLIF(regexp_extract(source_file, '([^/]+)/[^/]*$', 1), '')"

STANDINGS_HEADERS_SQL = f"""
SELECT source_file, snapshot_at, {_str('doc', '$.parameters.league')} AS league_id,
  {_str('doc', '$.parameters.season')} AS season, {_str('doc', '$.response[0].league.country')} AS country,
  {_str('doc', '$.response[0].league.name')} AS competition_name,
  {_int('doc', '$.response[0].league.season')} AS competition_season,
  CAST(CASE WHEN json_type(json_extract(doc, '$.response[0].league.standings')) = 'ARRAY'
    THEN json_array_length(json_extract(doc, '$.response[0].league.standings')) ELSE 0 END AS INTEGER) AS groups,
  CAST(CASE WHEN json_type(json_extract(doc, '$.response[0].league.standings[0]')) = 'ARRAY'
    THEN json_array_length(json_extract(doc, '$.response[0].league.standings[0]')) ELSE 0 END AS INTEGER)
    AS first_group_teams
FROM ({_docs('standings_raw')}) WHERE doc IS NOT NULL"""

DROPPED_GROUP_ROWS_SQL = f"""
WITH p AS (SELECT source_file, raw_data, {_DOC} AS doc FROM (SELECT DISTINCT source_file, raw_data FROM standings_raw)),
r AS (SELECT p.source_file, p.raw_data, p.doc, CAST(e.key AS INTEGER) AS ri, e.value AS resp
      FROM p, json_each(json_extract(p.doc, '$.response')) e
      WHERE p.doc IS NOT NULL AND json_type(json_extract(p.doc, '$.response')) = 'ARRAY'),
g AS (SELECT r.source_file, r.raw_data, r.doc, r.ri, CAST(x.key AS INTEGER) AS gi, x.value AS grp
      FROM r, json_each(json_extract(r.resp, '$.league.standings')) x
      WHERE json_type(json_extract(r.resp, '$.league.standings')) = 'ARRAY'),
c AS (SELECT source_file, raw_data, any_value({_str('doc', '$.parameters.league')}) AS league_id,
        any_value({_str('doc', '$.parameters.season')}) AS season,
        sum(CASE WHEN (ri > 0 OR gi > 0) AND json_type(grp) = 'ARRAY' THEN json_array_length(grp) ELSE 0 END)
          AS dropped
      FROM g GROUP BY source_file, raw_data)
SELECT league_id, season, count(*) AS documents, sum(dropped)::BIGINT AS dropped_rows
FROM c WHERE dropped > 0 GROUP BY league_id, season"""

CATALOGUE_NAME_COLLISIONS_SQL = f"""
WITH r AS (SELECT *, lower(league_name) AS name_lower FROM ({CATALOGUE_LEAGUES_SQL})
           WHERE league_name IS NOT NULL AND league_id IS NOT NULL),
s AS (SELECT country_param, season_param, name_lower, source_file, snapshot_at,
        first(league_id ORDER BY item_pos, league_id) AS first_id
      FROM r GROUP BY ALL HAVING count(DISTINCT league_id) >= 2),
c AS (SELECT r.country_param, r.season_param, r.name_lower, count(DISTINCT r.source_file) AS snapshots,
        count(DISTINCT r.league_id) AS ids
      FROM r JOIN s ON r.country_param = s.country_param AND r.season_param = s.season_param
        AND r.name_lower = s.name_lower AND r.source_file = s.source_file AND r.snapshot_at = s.snapshot_at
      GROUP BY ALL),
n AS (SELECT country_param, season_param, name_lower, first_id FROM s
      QUALIFY row_number() OVER (PARTITION BY country_param, season_param, name_lower
                                 ORDER BY snapshot_at DESC, source_file DESC) = 1)
SELECT c.country_param, c.season_param, c.name_lower, c.snapshots, c.ids, n.first_id
FROM c JOIN n ON c.country_param = n.country_param AND c.season_param = n.season_param
  AND c.name_lower = n.name_lower"""

REQUEST_MANIFEST_SQL = _RESOLVED + """
SELECT country, league_name, season, league_id, 'standings' AS endpoint, 'standings' AS dataset,
  MAP {'league': CAST(league_id AS VARCHAR), 'season': CAST(season AS VARCHAR)} AS params,
  'standings_' || replace(lower(league_name), ' ', '_') || '_season_' || CAST(season AS VARCHAR) AS file_name
FROM m
UNION ALL
SELECT country, league_name, season, league_id, 'fixtures', 'fixtures_completed',
  MAP {'league': CAST(league_id AS VARCHAR), 'season': CAST(season AS VARCHAR), 'status': 'FT-AET-PEN'},
  'fixtures_completed_' || replace(lower(league_name), ' ', '_') || '_season_' || CAST(season AS VARCHAR)
FROM m"""

SNAPSHOT_INVENTORY_SQL = f"""
WITH a AS (
  SELECT {_DATASET} AS dataset, {_str('doc', '$.parameters.league')} AS scope,
    {_str('doc', '$.parameters.season')} AS season, source_file, snapshot_at, {_ACCEPTED} AS accepted
  FROM ({_docs('standings_raw')})
  UNION ALL
  SELECT {_DATASET}, {_str('doc', '$.parameters.league')}, {_str('doc', '$.parameters.season')}, source_file,
    snapshot_at, {_ACCEPTED} FROM ({_docs('fixtures_raw')})
  UNION ALL
  SELECT {_DATASET}, {_str('doc', '$.parameters.country')}, {_str('doc', '$.parameters.season')}, source_file,
    snapshot_at, {_ACCEPTED} FROM ({_docs('league_catalogue_raw')}))
SELECT dataset, scope, season, count(*) AS raw_rows, count(DISTINCT source_file) AS files,
  count(*) FILTER (WHERE NOT accepted) AS rejected, min(snapshot_at) AS first_snapshot_at,
  max(snapshot_at) AS last_snapshot_at
FROM a GROUP BY dataset, scope, season"""

INGEST_COVERAGE_SQL = _RESOLVED + f""",
a AS (
  SELECT 's' AS kind, {_str('doc', '$.parameters.league')} AS lp, {_str('doc', '$.parameters.season')} AS sp,
    source_file, snapshot_at, {_ACCEPTED} AS accepted FROM ({_docs('standings_raw')})
  UNION ALL
  SELECT 'f', {_str('doc', '$.parameters.league')}, {_str('doc', '$.parameters.season')}, source_file, snapshot_at,
    {_ACCEPTED} FROM ({_docs('fixtures_raw')})),
g AS (SELECT lp, sp,
        count(DISTINCT source_file) FILTER (WHERE accepted AND kind = 's') AS standings_files,
        count(DISTINCT source_file) FILTER (WHERE accepted AND kind = 'f') AS fixtures_files,
        max(snapshot_at) FILTER (WHERE accepted AND kind = 's') AS last_standings_at,
        max(snapshot_at) FILTER (WHERE accepted AND kind = 'f') AS last_fixtures_at,
        count(*) FILTER (WHERE NOT accepted) AS rejected
      FROM a WHERE lp IS NOT NULL AND sp IS NOT NULL GROUP BY lp, sp)
SELECT m.country, m.league_name, m.season, m.league_id, COALESCE(g.standings_files, 0) AS standings_files,
  COALESCE(g.fixtures_files, 0) AS fixtures_files, g.last_standings_at, g.last_fixtures_at,
  COALESCE(g.rejected, 0) AS rejected
FROM m LEFT JOIN g ON g.lp = CAST(m.league_id AS VARCHAR) AND g.sp = CAST(m.season AS VARCHAR)"""

_SIGHTINGS = f"""
SELECT team_id, team_name, competition_name, snapshot_at, source_file FROM ({STAGE_STANDINGS_SQL})
UNION ALL SELECT home_team_id, home_team_name, competition_name, snapshot_at, source_file FROM ({STAGE_FIXTURES_SQL})
UNION ALL SELECT away_team_id, away_team_name, competition_name, snapshot_at, source_file FROM ({STAGE_FIXTURES_SQL})"""

TEAM_DIMENSION_SQL = f"""
WITH t AS (SELECT * FROM ({_SIGHTINGS}) WHERE team_id IS NOT NULL),
a AS (SELECT team_id, count(DISTINCT team_name) AS names, count(DISTINCT competition_name) AS competitions,
        min(snapshot_at) AS first_seen, max(snapshot_at) AS last_seen FROM t GROUP BY team_id),
n AS (SELECT team_id, team_name AS latest_name FROM t WHERE team_name IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY snapshot_at DESC, source_file DESC, team_name ASC) = 1)
SELECT a.team_id, n.latest_name, a.names, a.competitions, a.first_seen, a.last_seen
FROM a LEFT JOIN n ON a.team_id = n.team_id"""

COMPETITION_DIMENSION_SQL = f"""
WITH s AS (SELECT * FROM ({STAGED_STANDINGS}) WHERE league_id IS NOT NULL AND season IS NOT NULL),
f AS (SELECT * FROM ({STAGED_FIXTURES}) WHERE league_id IS NOT NULL AND season IS NOT NULL),
x AS (SELECT league_id, season, 's' AS kind, source_file, snapshot_at, team_id FROM s
      UNION ALL SELECT league_id, season, 'f', source_file, snapshot_at, home_team_id FROM f
      UNION ALL SELECT league_id, season, 'f', source_file, snapshot_at, away_team_id FROM f),
a AS (SELECT league_id, season, count(DISTINCT source_file) FILTER (WHERE kind = 's') AS standings_files,
        count(DISTINCT source_file) FILTER (WHERE kind = 'f') AS fixtures_files, count(DISTINCT team_id) AS teams,
        min(snapshot_at) AS first_snapshot_at, max(snapshot_at) AS last_snapshot_at FROM x GROUP BY league_id, season),
sn AS (SELECT league_id, season, competition_name, country FROM s
       QUALIFY row_number() OVER (PARTITION BY league_id, season ORDER BY {_NEWEST_COPY}) = 1),
fn AS (SELECT league_id, season, competition_name FROM f
       QUALIFY row_number() OVER (PARTITION BY league_id, season ORDER BY {_NEWEST_COPY}) = 1)
SELECT a.league_id, a.season,
  CASE WHEN EXISTS (SELECT 1 FROM sn WHERE sn.league_id = a.league_id AND sn.season = a.season)
       THEN (SELECT sn.competition_name FROM sn WHERE sn.league_id = a.league_id AND sn.season = a.season)
       ELSE (SELECT fn.competition_name FROM fn WHERE fn.league_id = a.league_id AND fn.season = a.season) END
    AS competition_name,
  (SELECT sn.country FROM sn WHERE sn.league_id = a.league_id AND sn.season = a.season) AS country,
  a.standings_files, a.fixtures_files, a.teams, a.first_snapshot_at, a.last_snapshot_at
FROM a"""

FIXTURE_RESCHEDULES_SQL = f"""
WITH d AS (SELECT fixture_id, count(DISTINCT fixture_date) AS dates, min(fixture_date) AS first_date,
             max(fixture_date) AS last_date
           FROM ({STAGE_FIXTURES_SQL}) WHERE fixture_id IS NOT NULL AND fixture_date IS NOT NULL
           GROUP BY fixture_id HAVING count(DISTINCT fixture_date) >= 2)
SELECT d.fixture_id, d.dates, d.first_date, d.last_date, l.status_short AS last_status
FROM d LEFT JOIN ({FIXTURE_LATEST_STATE_SQL}) l ON d.fixture_id = l.fixture_id"""

FIXTURE_STATUS_TRANSITIONS_SQL = f"""
WITH o AS (SELECT DISTINCT fixture_id, snapshot_at, status_short FROM ({STAGE_FIXTURES_SQL})
           WHERE fixture_id IS NOT NULL AND status_short IS NOT NULL),
t AS (SELECT fixture_id, lag(status_short) OVER (PARTITION BY fixture_id ORDER BY snapshot_at, status_short)
        AS from_status, status_short AS to_status FROM o)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT fixture_id) AS fixtures
FROM t WHERE from_status IS NOT NULL AND from_status <> to_status GROUP BY from_status, to_status"""

_DONE = "status_short IN ('FT', 'AET', 'PEN')"
_OPEN = "status_short IN ('NS', 'TBD', 'PST', 'CANC')"
_SCORED = f"({_DONE} AND home_goals IS NOT NULL AND away_goals IS NOT NULL)"

COMPETITION_SEASON_SUMMARY_SQL = f"""
WITH a AS (
  SELECT league_id, season, count(*) AS fixtures, count(*) FILTER (WHERE {_DONE}) AS completed,
    count(*) FILTER (WHERE {_OPEN}) AS unplayed,
    count(*) FILTER (WHERE status_short IS NULL OR NOT ({_DONE} OR {_OPEN})) AS other,
    count(*) FILTER (WHERE {_SCORED}) AS scored,
    count(*) FILTER (WHERE {_SCORED} AND home_goals > away_goals) AS home_wins,
    count(*) FILTER (WHERE {_SCORED} AND home_goals = away_goals) AS draws,
    count(*) FILTER (WHERE {_SCORED} AND home_goals < away_goals) AS away_wins,
    COALESCE(sum(home_goals + away_goals) FILTER (WHERE {_SCORED}), 0)::BIGINT AS goals
  FROM ({FIXTURE_LATEST_STATE_SQL}) WHERE league_id IS NOT NULL AND season IS NOT NULL GROUP BY league_id, season)
SELECT *, {_half_up_2('goals', 'scored', 10)} AS goals_per_game FROM a"""

STANDINGS_FOR_COMPETITIONS_SQL = f"""
SELECT league_id, season, country, competition_name, team_id, team_name, points, updated_at, source_file,
  snapshot_at, item_pos
FROM ({STAGE_STANDINGS_SQL}) WHERE competition_name IN ('Premier Division')"""

TEAMS_MISSING_FROM_NEWEST_SQL = f"""
WITH s AS (SELECT * FROM ({STAGE_STANDINGS_SQL}) WHERE competition_name IS NOT NULL),
m AS (SELECT competition_name, max(updated_at) AS m FROM s GROUP BY competition_name HAVING max(updated_at) IS NOT NULL),
t AS (SELECT competition_name, team_id, max(updated_at) AS last_updated_at FROM s WHERE team_id IS NOT NULL
      GROUP BY competition_name, team_id),
ls AS (SELECT s.competition_name, s.team_id, max(s.season) AS last_season FROM s JOIN t
         ON s.competition_name = t.competition_name AND s.team_id = t.team_id
         AND s.updated_at IS NOT DISTINCT FROM t.last_updated_at
       GROUP BY s.competition_name, s.team_id)
SELECT t.competition_name, t.team_id, t.last_updated_at, ls.last_season
FROM t JOIN m ON t.competition_name = m.competition_name
LEFT JOIN ls ON ls.competition_name = t.competition_name AND ls.team_id = t.team_id
WHERE t.last_updated_at IS NULL OR t.last_updated_at <> m.m"""

UPDATE_REGRESSIONS_SQL = f"""
WITH d AS (SELECT league_id, season, source_file, snapshot_at, max(updated_at) AS doc_update
           FROM ({STAGE_STANDINGS_SQL})
           WHERE league_id IS NOT NULL AND season IS NOT NULL AND updated_at IS NOT NULL
           GROUP BY league_id, season, source_file, snapshot_at),
p AS (SELECT d.*, (SELECT max(e.doc_update) FROM d e WHERE e.league_id = d.league_id AND e.season = d.season
                   AND e.snapshot_at < d.snapshot_at) AS previous_max_update FROM d)
SELECT * FROM p WHERE previous_max_update > doc_update"""

_NOT_NULL_SPECS = [
    ("stg_standings", STAGE_STANDINGS_SQL, ["team_id"]),
    ("stg_fixtures", STAGE_FIXTURES_SQL, ["fixture_id"]),
    ("mart_team_performance", TEAM_PERFORMANCE_SQL, ["team_id", "team_name"]),
    ("mart_match_prediction", MATCH_PREDICTION_SQL,
     ["fixture_id", "home_team_id", "away_team_id", "home_win_index", "draw_index", "away_win_index",
      "suggested_pick"]),
]

QUALITY_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{model}' AS model, '{col}' AS column_name, count(*) FILTER (WHERE {col} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {col} IS NULL) = 0 AS passed FROM ({sql})"
    for model, sql, cols in _NOT_NULL_SPECS
    for col in cols
)

MODEL_TESTS_SQL = f"""
SELECT model, column_name, 'not_null' AS test, nulls AS failures, passed FROM ({QUALITY_NOT_NULL_SQL})
UNION ALL
SELECT 'mart_match_prediction', 'fixture_id', 'unique', count(*), count(*) = 0 FROM ({QUALITY_UNIQUE_SQL})"""

PREDICTION_INDEX_AUDIT_SQL = f"""
SELECT (home_win_index + draw_index + away_win_index)::INTEGER AS index_sum, suggested_pick,
  count(*) AS predictions,
  count(*) FILTER (WHERE least(home_win_index, draw_index, away_win_index) < 0
                      OR greatest(home_win_index, draw_index, away_win_index) > 100) AS out_of_range
FROM ({MATCH_PREDICTION_SQL}) GROUP BY ALL"""

PREDICTION_BACKTEST_SQL = f"""
WITH l AS (SELECT fixture_id, CASE WHEN home_goals > away_goals THEN 'HOME' WHEN home_goals < away_goals THEN 'AWAY'
                                   ELSE 'DRAW' END AS actual
           FROM ({FIXTURE_LATEST_STATE_SQL})
           WHERE {_DONE} AND home_goals IS NOT NULL AND away_goals IS NOT NULL)
SELECT p.suggested_pick, l.actual, count(*) AS predictions, count(DISTINCT p.fixture_id) AS fixtures
FROM ({MATCH_PREDICTION_SQL}) p JOIN l ON p.fixture_id = l.fixture_id GROUP BY ALL"""

STANDINGS_VS_RESULTS_SQL = f"""
WITH f AS (SELECT league_id, season, team_id, played AS feed_played, points AS feed_points,
             goals_diff AS feed_goal_diff
           FROM ({STAGED_STANDINGS})
           WHERE league_id IS NOT NULL AND season IS NOT NULL AND team_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY league_id, season, team_id
                                      ORDER BY updated_at DESC NULLS LAST, {_NEWEST_COPY}) = 1),
r AS (SELECT league_id, season, team_id, played AS results_played, points AS results_points,
        goal_diff AS results_goal_diff FROM ({TABLE_FROM_RESULTS_SQL}))
SELECT COALESCE(f.league_id, r.league_id) AS league_id, COALESCE(f.season, r.season) AS season,
  COALESCE(f.team_id, r.team_id) AS team_id, feed_played, feed_points, feed_goal_diff,
  results_played, results_points, results_goal_diff, feed_played - results_played AS played_diff,
  feed_points - results_points AS points_diff, feed_goal_diff - results_goal_diff AS goal_diff_diff
FROM f FULL OUTER JOIN r ON f.league_id = r.league_id AND f.season = r.season AND f.team_id = r.team_id"""

PREDICTION_CALIBRATION_SQL = f"""
WITH l AS (SELECT fixture_id, CASE WHEN home_goals > away_goals THEN 'HOME' WHEN home_goals < away_goals THEN 'AWAY'
                                   ELSE 'DRAW' END AS actual
           FROM ({FIXTURE_LATEST_STATE_SQL})
           WHERE {_DONE} AND home_goals IS NOT NULL AND away_goals IS NOT NULL),
p AS (SELECT fixture_id, suggested_pick,
        (CASE suggested_pick WHEN 'HOME' THEN home_win_index WHEN 'DRAW' THEN draw_index
         ELSE away_win_index END // 10 * 10)::INTEGER AS index_band
      FROM ({MATCH_PREDICTION_SQL}))
SELECT p.suggested_pick, p.index_band, count(*) AS predictions,
  count(*) FILTER (WHERE l.actual = p.suggested_pick) AS hits,
  round(count(*) FILTER (WHERE l.actual = p.suggested_pick) / count(*), 6) AS hit_rate
FROM p JOIN l ON p.fixture_id = l.fixture_id GROUP BY p.suggested_pick, p.index_band"""

# Job name -> reference SQL.
REFERENCE_SQL = {
    "stage_standings": STAGE_STANDINGS_SQL,
    "stage_fixtures": STAGE_FIXTURES_SQL,
    "error_gate": ERROR_GATE_SQL,
    "completed_fixtures": COMPLETED_FIXTURES_SQL,
    "unplayed_fixtures": UNPLAYED_FIXTURES_SQL,
    "fixture_latest_state": FIXTURE_LATEST_STATE_SQL,
    "newest_snapshot": NEWEST_SNAPSHOT_SQL,
    "latest_update": LATEST_UPDATE_SQL,
    "team_performance": TEAM_PERFORMANCE_SQL,
    "team_performance_all_competitions": TEAM_PERFORMANCE_ALL_COMPETITIONS_SQL,
    "latest_per_team": LATEST_PER_TEAM_SQL,
    "match_features": MATCH_FEATURES_SQL,
    "bias_scores": BIAS_SCORES_SQL,
    "match_prediction": MATCH_PREDICTION_SQL,
    "quality_unique": QUALITY_UNIQUE_SQL,
    "standings_history": STANDINGS_HISTORY_SQL,
    "rank_changes": RANK_CHANGES_SQL,
    "standings_as_of": STANDINGS_AS_OF_SQL,
    "table_from_results": TABLE_FROM_RESULTS_SQL,
    "duplicate_snapshots": DUPLICATE_SNAPSHOTS_SQL,
    "snapshot_path_parts": SNAPSHOT_PATH_PARTS_SQL,
    "catalogue_leagues": CATALOGUE_LEAGUES_SQL,
    "resolve_leagues": RESOLVE_LEAGUES_SQL,
    "unresolved_leagues": UNRESOLVED_LEAGUES_SQL,
    "standings_sanity_checks": STANDINGS_SANITY_CHECKS_SQL,
    "fixture_sanity_checks": FIXTURE_SANITY_CHECKS_SQL,
    "standings_headers": STANDINGS_HEADERS_SQL,
    "dropped_group_rows": DROPPED_GROUP_ROWS_SQL,
    "catalogue_name_collisions": CATALOGUE_NAME_COLLISIONS_SQL,
    "request_manifest": REQUEST_MANIFEST_SQL,
    "snapshot_inventory": SNAPSHOT_INVENTORY_SQL,
    "ingest_coverage": INGEST_COVERAGE_SQL,
    "team_dimension": TEAM_DIMENSION_SQL,
    "competition_dimension": COMPETITION_DIMENSION_SQL,
    "fixture_reschedules": FIXTURE_RESCHEDULES_SQL,
    "fixture_status_transitions": FIXTURE_STATUS_TRANSITIONS_SQL,
    "competition_season_summary": COMPETITION_SEASON_SUMMARY_SQL,
    "standings_for_competitions": STANDINGS_FOR_COMPETITIONS_SQL,
    "teams_missing_from_newest": TEAMS_MISSING_FROM_NEWEST_SQL,
    "update_regressions": UPDATE_REGRESSIONS_SQL,
    "quality_not_null": QUALITY_NOT_NULL_SQL,
    "model_tests": MODEL_TESTS_SQL,
    "prediction_index_audit": PREDICTION_INDEX_AUDIT_SQL,
    "prediction_backtest": PREDICTION_BACKTEST_SQL,
    "standings_vs_results": STANDINGS_VS_RESULTS_SQL,
    "prediction_calibration": PREDICTION_CALIBRATION_SQL,
}

"""Reference SQL for DuckDB, used by the tests to check the Spark queries.

Each constant states, in plain SQL over the tables registered under their own names,
what one query returns.  They favour obviousness over speed: the similarity joins
compare every pair of records sharing any token, with no prefix filter, so they
check the filtered Spark plans independently.
"""

# A basket's set: distinct non-NULL tokens of its rows with the greatest load time.
_BASKET_TOKENS = """
latest AS (SELECT record_id, max(loaded_at) AS loaded_at FROM basket_sets GROUP BY record_id),
latest_rows AS (SELECT b.* FROM basket_sets b JOIN latest l USING (record_id, loaded_at)),
basket_tokens AS (
  SELECT DISTINCT record_id, token FROM (
    SELECT record_id, unnest(tokens) AS token FROM latest_rows) WHERE token IS NOT NULL),
freq AS (SELECT token, count(*) AS freq FROM basket_tokens GROUP BY token),
sizes AS (SELECT record_id, count(*) AS n FROM basket_tokens GROUP BY record_id)
"""

# Every pair of records sharing a token, with its overlap and union sizes.
_PAIR_OVERLAPS = """
common AS (
  SELECT a.record_id AS id_a, b.record_id AS id_b, count(*) AS o
  FROM basket_tokens a JOIN basket_tokens b ON a.token = b.token AND a.record_id < b.record_id
  GROUP BY a.record_id, b.record_id),
scored AS (
  SELECT id_a, id_b, o, x.n + y.n - o AS u, CAST(o AS DOUBLE) / (x.n + y.n - o) AS similarity
  FROM common JOIN sizes x ON x.record_id = id_a JOIN sizes y ON y.record_id = id_b)
"""

# The main hub: the destination named by the most rows, ties by the smallest id.
_HUB = """
hub AS (SELECT dst AS node FROM road_edges GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 1)
"""

MEAN_INCOMING_WEIGHT = """
SELECT dst AS node, avg(weight) AS avg_weight FROM road_edges
WHERE weight IS NOT NULL GROUP BY dst
"""

MEAN_OUTGOING_WEIGHT = """
SELECT src AS node, avg(weight) AS avg_weight FROM road_edges
WHERE weight IS NOT NULL GROUP BY src
"""

WEIGHT_PARTIALS_PER_BATCH = """
SELECT batch_id, 'in' AS direction, dst AS node, sum(weight) AS weight_sum,
       CAST(count(*) AS BIGINT) AS edge_count
FROM road_edges WHERE weight IS NOT NULL GROUP BY batch_id, dst
UNION ALL
SELECT batch_id, 'out', src, sum(weight), CAST(count(*) AS BIGINT)
FROM road_edges WHERE weight IS NOT NULL GROUP BY batch_id, src
"""

MERGED_INCOMING_TOTALS = """
SELECT dst AS node, sum(weight) AS weight_sum, CAST(count(*) AS BIGINT) AS edge_count,
       avg(weight) AS avg_weight
FROM road_edges WHERE weight IS NOT NULL GROUP BY dst
"""

NODES_RANKED_BY_OUTGOING_MEAN = f"""
SELECT node, avg_weight,
       CAST(row_number() OVER (ORDER BY avg_weight DESC, node) AS BIGINT) AS rank
FROM ({MEAN_OUTGOING_WEIGHT})
"""

TOP_100_NODES_BY_OUTGOING_MEAN = f"""
SELECT rank, node, avg_weight FROM ({NODES_RANKED_BY_OUTGOING_MEAN}) WHERE rank <= 100
"""

NODE_DEGREES = """
WITH ends AS (
  SELECT dst AS node, 1 AS is_in, weight FROM road_edges
  UNION ALL SELECT src, 0, weight FROM road_edges)
SELECT node,
       CAST(sum(is_in) AS BIGINT) AS in_degree,
       CAST(sum(1 - is_in) AS BIGINT) AS out_degree,
       sum(CASE WHEN is_in = 1 THEN weight END) AS in_weight,
       sum(CASE WHEN is_in = 0 THEN weight END) AS out_weight
FROM ends GROUP BY node
"""

FEED_QUALITY_PER_BATCH = """
WITH g AS (
  SELECT edge_id, src, dst, weight, batch_id, event_ts, ingest_ts, count(*) AS c
  FROM road_edges GROUP BY ALL)
SELECT batch_id,
       CAST(sum(c) AS BIGINT) AS row_count,
       CAST(sum(CASE WHEN edge_id IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_edge_id,
       CAST(sum(CASE WHEN weight IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_weight,
       CAST(sum(CASE WHEN src = dst THEN c ELSE 0 END) AS BIGINT) AS self_loops,
       CAST(sum(c) - count(*) AS BIGINT) AS repeated_rows,
       CAST(sum(CASE WHEN ingest_ts > event_ts + INTERVAL 1 HOUR THEN c ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(sum(CASE WHEN weight = 0.0 THEN c ELSE 0 END) AS BIGINT) AS zero_weight
FROM g GROUP BY batch_id
"""

ALL_VERTICES = """
SELECT DISTINCT node FROM (SELECT src AS node FROM road_edges UNION ALL SELECT dst FROM road_edges)
"""

LATEST_MEASUREMENT_PER_SEGMENT = """
SELECT edge_id, src, dst, weight, event_ts, ingest_ts FROM road_edges
WHERE edge_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY edge_id
  ORDER BY ingest_ts DESC, event_ts DESC, weight DESC NULLS LAST, src, dst) = 1
"""

INCOMING_SUMMARY_PER_NODE = """
SELECT dst AS node, sum(weight) AS weight_sum, CAST(count(*) AS BIGINT) AS edge_count,
       avg(weight) AS avg_weight, max(batch_id) AS last_batch_id
FROM road_edges WHERE weight IS NOT NULL GROUP BY dst
"""

NODES_REACHABLE_FROM_HUB = f"""
WITH RECURSIVE {_HUB.strip()},
reached(node) AS (
  SELECT node FROM hub WHERE node IN (SELECT src FROM road_edges UNION SELECT dst FROM road_edges)
  UNION
  SELECT e.dst FROM reached r JOIN road_edges e ON e.src = r.node)
SELECT node FROM reached
"""

COUNT_REACHABLE_FROM_HUB = f"""
WITH RECURSIVE {_HUB.strip()},
reached(node) AS (
  SELECT node FROM hub
  UNION
  SELECT e.dst FROM reached r JOIN road_edges e ON e.src = r.node)
SELECT CAST(count(*) AS BIGINT) AS reachable_count
FROM reached WHERE node <> (SELECT node FROM hub)
"""

NODES_REACHING_HUB = f"""
WITH RECURSIVE {_HUB.strip()},
reaching(node) AS (
  SELECT node FROM hub
  UNION
  SELECT e.src FROM reaching r JOIN road_edges e ON e.dst = r.node)
SELECT node FROM reaching WHERE node <> (SELECT node FROM hub)
"""

COUNT_REACHABLE_PER_SOURCE = """
WITH RECURSIVE sources AS (SELECT DISTINCT node AS source FROM probes WHERE kind = 'source'),
reached(source, node) AS (
  SELECT source, source FROM sources
  UNION
  SELECT r.source, e.dst FROM reached r JOIN road_edges e ON e.src = r.node)
SELECT s.source, CAST(count(r.node) AS BIGINT) AS reachable_count
FROM sources s LEFT JOIN reached r ON r.source = s.source AND r.node <> s.source
GROUP BY s.source
"""

BASKET_CLEAN_SETS = f"""
WITH {_BASKET_TOKENS.strip()},
meta AS (SELECT record_id, max(loaded_at) AS loaded_at, CAST(count(*) AS BIGINT) AS n_rows
         FROM latest_rows GROUP BY record_id),
sets AS (SELECT record_id, list(token ORDER BY token) AS tokens FROM basket_tokens GROUP BY record_id)
SELECT m.record_id, coalesce(s.tokens, CAST([] AS BIGINT[])) AS tokens,
       CAST(coalesce(len(s.tokens), 0) AS BIGINT) AS size, m.loaded_at, m.n_rows
FROM meta m LEFT JOIN sets s USING (record_id)
"""

BASKET_TOKEN_FREQUENCIES = f"""
WITH {_BASKET_TOKENS.strip()}
SELECT token, CAST(freq AS BIGINT) AS freq FROM freq
"""

BASKET_TOKEN_RANKS = f"""
WITH {_BASKET_TOKENS.strip()}
SELECT token, CAST(freq AS BIGINT) AS freq,
       CAST(row_number() OVER (ORDER BY freq, token) - 1 AS BIGINT) AS token_rank
FROM freq
"""

_ORDERED = """
ordered AS (
  SELECT l.record_id,
         coalesce(list(t.token ORDER BY f.freq, t.token) FILTER (WHERE t.token IS NOT NULL),
                  CAST([] AS BIGINT[])) AS tokens
  FROM (SELECT DISTINCT record_id FROM latest_rows) l
  LEFT JOIN basket_tokens t USING (record_id) LEFT JOIN freq f USING (token)
  GROUP BY l.record_id)
"""

BASKETS_IN_RARITY_ORDER = f"""
WITH {_BASKET_TOKENS.strip()}, {_ORDERED.strip()}
SELECT record_id, tokens, CAST(len(tokens) AS BIGINT) AS size FROM ordered
"""

_PREFIXES = """
prefixes AS (
  SELECT record_id, CAST(len(tokens) AS BIGINT) AS size,
         CAST(CASE WHEN len(tokens) = 0 THEN 0
                   ELSE len(tokens) - (len(tokens) + 1) // 2 + 1 END AS BIGINT) AS prefix_length,
         tokens
  FROM ordered)
"""

BASKET_PREFIXES_AT_HALF = f"""
WITH {_BASKET_TOKENS.strip()}, {_ORDERED.strip()}, {_PREFIXES.strip()}
SELECT record_id, size, prefix_length, tokens[1:prefix_length] AS prefix FROM prefixes
"""

_POSTINGS = """
postings AS (
  SELECT token, record_id, CAST(pos - 1 AS BIGINT) AS pos, size
  FROM (SELECT record_id, size, prefix_length,
               unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos FROM prefixes)
  WHERE pos <= prefix_length)
"""

BASKET_PREFIX_POSTINGS_AT_HALF = f"""
WITH {_BASKET_TOKENS.strip()}, {_ORDERED.strip()}, {_PREFIXES.strip()}, {_POSTINGS.strip()}
SELECT token, record_id, pos, size FROM postings
"""

BASKET_PAIRS_SHARING_A_PREFIX_TOKEN = f"""
WITH {_BASKET_TOKENS.strip()}, {_ORDERED.strip()}, {_PREFIXES.strip()}, {_POSTINGS.strip()}
SELECT a.token, a.record_id AS id_a, a.pos AS pos_a, a.size AS size_a,
       b.record_id AS id_b, b.pos AS pos_b, b.size AS size_b
FROM postings a JOIN postings b ON a.token = b.token AND a.record_id < b.record_id
"""

BASKET_PAIRS_PASSING_POSITION_FILTER = f"""
WITH {_BASKET_TOKENS.strip()}, {_ORDERED.strip()}, {_PREFIXES.strip()}, {_POSTINGS.strip()}
SELECT DISTINCT a.record_id AS id_a, b.record_id AS id_b
FROM postings a JOIN postings b ON a.token = b.token AND a.record_id < b.record_id
WHERE least(a.size - a.pos, b.size - b.pos) >= (a.size + b.size + 2) // 3
"""

BASKET_POSTING_LISTS = f"""
WITH {_BASKET_TOKENS.strip()}
SELECT token, list(record_id ORDER BY record_id) AS record_ids, CAST(count(*) AS BIGINT) AS n_records
FROM basket_tokens GROUP BY token
"""

REQUESTED_PAIR_SCORES = f"""
WITH {_BASKET_TOKENS.strip()},
sets AS (
  SELECT l.record_id, coalesce(list(t.token) FILTER (WHERE t.token IS NOT NULL),
                               CAST([] AS BIGINT[])) AS s
  FROM (SELECT DISTINCT record_id FROM latest_rows) l LEFT JOIN basket_tokens t USING (record_id)
  GROUP BY l.record_id),
j AS (
  SELECT c.check_id, c.id_a, c.id_b,
         CASE WHEN a.record_id IS NOT NULL AND b.record_id IS NOT NULL
              THEN CAST(len(list_intersect(a.s, b.s)) AS BIGINT) END AS overlap,
         len(a.s) + len(b.s) AS total
  FROM pair_checks c LEFT JOIN sets a ON a.record_id = c.id_a LEFT JOIN sets b ON b.record_id = c.id_b)
SELECT check_id, id_a, id_b, overlap,
       CASE WHEN total - overlap > 0 THEN CAST(overlap AS DOUBLE) / (total - overlap) END AS similarity
FROM j
"""

BASKET_PAIRS_AT_HALF = f"""
WITH {_BASKET_TOKENS.strip()}, {_PAIR_OVERLAPS.strip()}
SELECT id_a, id_b, similarity FROM scored WHERE 2 * o >= u
"""

BASKET_PAIRS_AT_FOUR_FIFTHS = f"""
WITH {_BASKET_TOKENS.strip()}, {_PAIR_OVERLAPS.strip()}
SELECT id_a, id_b, similarity FROM scored WHERE 5 * o >= 4 * u
"""

TOP_5_PARTNERS_PER_BASKET = f"""
WITH {_BASKET_TOKENS.strip()}, {_PAIR_OVERLAPS.strip()},
pairs AS (SELECT id_a, id_b, similarity FROM scored WHERE 2 * o >= u),
both_ways AS (SELECT id_a AS record_id, id_b AS partner_id, similarity FROM pairs
              UNION ALL SELECT id_b, id_a, similarity FROM pairs)
SELECT record_id, CAST(rank AS BIGINT) AS rank, partner_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY similarity DESC, partner_id) AS rank
  FROM both_ways) WHERE rank <= 5
"""

PAIR_COUNTS_PER_THRESHOLD = f"""
WITH {_BASKET_TOKENS.strip()}, {_PAIR_OVERLAPS.strip()},
t(threshold, p, q) AS (VALUES (0.5, 1, 2), (0.6, 3, 5), (0.7, 7, 10), (0.8, 4, 5), (0.9, 9, 10), (1.0, 1, 1))
SELECT CAST(t.threshold AS DOUBLE) AS threshold,
       CAST(count(s.id_a) AS BIGINT) AS pair_count
FROM t LEFT JOIN scored s ON s.o * t.q >= t.p * s.u
GROUP BY t.threshold
"""

NEW_DAY_BASKET_PAIRS_AT_HALF = f"""
WITH {_BASKET_TOKENS.strip()}, {_PAIR_OVERLAPS.strip()},
new_ids AS (SELECT record_id FROM latest
            WHERE date_trunc('day', loaded_at AT TIME ZONE 'UTC')
                = (SELECT date_trunc('day', max(loaded_at) AT TIME ZONE 'UTC') FROM basket_sets))
SELECT id_a, id_b, similarity FROM scored
WHERE 2 * o >= u AND (id_a IN (SELECT record_id FROM new_ids) OR id_b IN (SELECT record_id FROM new_ids))
"""

FREQUENT_BASKET_TOKENS = f"""
WITH {_BASKET_TOKENS.strip()}
SELECT token, CAST(freq AS BIGINT) AS approx_freq FROM freq
WHERE freq * 1000 >= (SELECT count(DISTINCT record_id) FROM basket_sets)
"""

NODE_AVERAGE_LINES = f"""
SELECT CAST(row_number() OVER (ORDER BY node) AS BIGINT) AS line_no,
       CAST(node AS VARCHAR) || chr(9) || CAST(avg_weight AS VARCHAR) AS line
FROM ({MEAN_INCOMING_WEIGHT})
"""

SIMILAR_PAIR_LINES = f"""
SELECT CAST(row_number() OVER (ORDER BY id_a, id_b) AS BIGINT) AS line_no,
       '(' || id_a || ',' || id_b || ')' || chr(9) || CAST(similarity AS VARCHAR) AS line
FROM ({BASKET_PAIRS_AT_HALF})
"""

TITLE_PAIRS_EXACT_WORDS = """
WITH words AS (
  SELECT DISTINCT record_id, w FROM (SELECT record_id, unnest(words) AS w FROM title_words)
  WHERE w IS NOT NULL),
sizes AS (SELECT record_id, count(*) AS n FROM words GROUP BY record_id),
common AS (
  SELECT a.record_id AS id_a, b.record_id AS id_b, count(*) AS o
  FROM words a JOIN words b ON a.w = b.w AND a.record_id < b.record_id GROUP BY ALL),
scored AS (
  SELECT id_a, id_b, o, x.n + y.n - o AS u FROM common
  JOIN sizes x ON x.record_id = id_a JOIN sizes y ON y.record_id = id_b)
SELECT id_a, id_b, CAST(o AS DOUBLE) / u AS similarity FROM scored WHERE 5 * o >= 4 * u
"""

# Text-line parsing: fields split on runs of white space.
_EDGE_FIELDS = r"""
parsed AS (
  SELECT file, line_no, line, f, len(f) AS n FROM (
    SELECT file, line_no, line,
           CASE WHEN trim(line, E' \t\r\n\x0B\f') = '' THEN CAST([] AS VARCHAR[])
                ELSE regexp_split_to_array(trim(regexp_replace(line, '[ \t\r\n\x0B\f]+', ' ', 'g')), ' ')
           END AS f
    FROM edge_lines)
  WHERE len(f) > 0),
checked AS (
  SELECT *,
    CASE WHEN n < 3 THEN 'too_few_fields' WHEN n > 4 THEN 'too_many_fields'
         WHEN NOT (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
               AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
               AND (n = 3 OR regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
         THEN 'bad_number' END AS reason
  FROM parsed),
edges AS (
  SELECT file, line_no,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS edge_id,
         CAST(f[2] AS BIGINT) AS src, CAST(f[3] AS BIGINT) AS dst,
         CASE WHEN n = 4 THEN CAST(f[4] AS DOUBLE) END AS weight
  FROM checked WHERE reason IS NULL)
"""

TYPED_EDGES_FROM_LINES = f"""
WITH {_EDGE_FIELDS.strip()}
SELECT * FROM edges
"""

UNREADABLE_EDGE_LINES = f"""
WITH {_EDGE_FIELDS.strip()}
SELECT file, line_no, line, reason FROM checked WHERE reason IS NOT NULL
"""

MEAN_INCOMING_WEIGHT_FROM_LINES = f"""
WITH {_EDGE_FIELDS.strip()}
SELECT dst AS node, avg(weight) AS avg_weight FROM edges WHERE weight IS NOT NULL GROUP BY dst
"""

RANKED_OUTGOING_MEAN_FROM_LINES = f"""
WITH {_EDGE_FIELDS.strip()}
SELECT node, avg_weight, CAST(row_number() OVER (ORDER BY avg_weight DESC, node) AS BIGINT) AS rank
FROM (SELECT src AS node, avg(weight) AS avg_weight FROM edges WHERE weight IS NOT NULL GROUP BY src)
"""

_SET_FIELDS = r"""
parsed AS (
  SELECT file, line_no, line, f FROM (
    SELECT file, line_no, line,
           CASE WHEN trim(line, E' \t\r\n\x0B\f') = '' THEN CAST([] AS VARCHAR[])
                ELSE regexp_split_to_array(trim(regexp_replace(line, '[ \t\r\n\x0B\f]+', ' ', 'g')), ' ')
           END AS f
    FROM set_lines)
  WHERE len(f) > 0),
checked AS (
  SELECT *,
    CASE WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)
         THEN 'bad_record_id'
         WHEN NOT list_bool_and(list_transform(f[2:], lambda x: regexp_full_match(x, '[+-]?[0-9]+')
                                                    AND TRY_CAST(x AS BIGINT) IS NOT NULL))
         THEN 'bad_token' END AS reason
  FROM parsed)
"""

TYPED_RECORDS_FROM_LINES = f"""
WITH {_SET_FIELDS.strip()}
SELECT file, line_no, CAST(f[1] AS BIGINT) AS record_id, CAST(f[2:] AS BIGINT[]) AS tokens
FROM checked WHERE reason IS NULL
"""

UNREADABLE_SET_LINES = f"""
WITH {_SET_FIELDS.strip()}
SELECT file, line_no, line, reason FROM checked WHERE reason IS NOT NULL
"""

RECORD_PAIRS_FROM_LINES_AT_HALF = f"""
WITH {_SET_FIELDS.strip()},
basket_tokens AS (
  SELECT DISTINCT record_id, token FROM (
    SELECT CAST(f[1] AS BIGINT) AS record_id, unnest(CAST(f[2:] AS BIGINT[])) AS token
    FROM checked WHERE reason IS NULL)),
sizes AS (SELECT record_id, count(*) AS n FROM basket_tokens GROUP BY record_id),
{_PAIR_OVERLAPS.strip()}
SELECT id_a, id_b, similarity FROM scored WHERE 2 * o >= u
"""


DISTINCT_FEED_ROWS = """
SELECT DISTINCT edge_id, src, dst, weight, batch_id, event_ts, ingest_ts FROM road_edges
"""

INCOMING_COUNT_AND_MEAN = """
SELECT dst AS node, CAST(count(*) AS BIGINT) AS edge_count, avg(weight) AS avg_weight
FROM road_edges WHERE weight IS NOT NULL GROUP BY dst
"""

HOURLY_INCOMING_MEAN_ON_TIME = """
WITH w AS (
  SELECT dst, weight, ingest_ts,
         make_timestamp(CAST(floor(epoch_us(event_ts) / 3600000000) AS BIGINT) * 3600000000) AS window_start
  FROM road_edges WHERE weight IS NOT NULL)
SELECT window_start, dst AS node, CAST(count(*) AS BIGINT) AS edge_count, avg(weight) AS avg_weight
FROM w WHERE epoch_us(ingest_ts) <= epoch_us(window_start) + 3 * 3600000000
GROUP BY window_start, dst
"""

# Graph traversals are recursive CTEs keyed by node (DuckDB's USING KEY): each step
# reads the rows changed in the previous step, and a node's row is replaced only by a
# strictly better one, so the recursion ends when nothing improves.

# Edges that carry a weight, the lightest per (src, dst); a heavier parallel edge or
# a repeat can never be on a shortest route.
_WEIGHTED = """
wedges AS (SELECT src, dst, min(weight) AS weight FROM road_edges
           WHERE weight IS NOT NULL GROUP BY src, dst)
"""

# Requested targets: distinct probe nodes of kind 'target'.
_TARGETS = """
targets AS (SELECT DISTINCT node AS target FROM probes WHERE kind = 'target')
"""

# Least total weight from every node to every target, over ``wedges``.
_DISTANCES = """
dist(target, node, distance) USING KEY (target, node) AS (
  SELECT target, target, CAST(0.0 AS DOUBLE) FROM targets
  WHERE target IN (SELECT src FROM wedges UNION SELECT dst FROM wedges)
  UNION
  SELECT c.target, c.node, c.distance FROM (
    SELECT d.target, e.src AS node, min(d.distance + e.weight) AS distance
    FROM dist d JOIN wedges e ON e.dst = d.node GROUP BY d.target, e.src) c
  LEFT JOIN recurring.dist r ON r.target = c.target AND r.node = c.node
  WHERE r.node IS NULL OR c.distance < r.distance)
"""

# Least total weight, then fewest edges, then the smallest node sequence (compared
# id by id), from every node to every target, over ``wedges``.
_ROUTES = """
routes(target, node, distance, hops, path) USING KEY (target, node) AS (
  SELECT target, target, CAST(0.0 AS DOUBLE), CAST(0 AS BIGINT), [target] FROM targets
  WHERE target IN (SELECT src FROM wedges UNION SELECT dst FROM wedges)
  UNION
  SELECT c.target, c.node, c.best.distance, c.best.hops, c.best.path FROM (
    SELECT d.target, e.src AS node,
           min({'distance': d.distance + e.weight, 'hops': d.hops + 1,
                'path': list_prepend(e.src, d.path)}) AS best
    FROM routes d JOIN wedges e ON e.dst = d.node GROUP BY d.target, e.src) c
  LEFT JOIN recurring.routes r ON r.target = c.target AND r.node = c.node
  WHERE r.node IS NULL
     OR c.best < {'distance': r.distance, 'hops': r.hops, 'path': r.path})
"""

_HUB_AS_TARGET = """
targets AS (SELECT node AS target FROM hub)
"""

DISTANCES_TO_HUB = f"""
WITH RECURSIVE {_HUB.strip()}, {_HUB_AS_TARGET.strip()}, {_WEIGHTED.strip()},
{_DISTANCES.strip()}
SELECT node, distance FROM dist
"""

DISTANCES_TO_EACH_TARGET = f"""
WITH RECURSIVE {_TARGETS.strip()}, {_WEIGHTED.strip()},
{_DISTANCES.strip()}
SELECT target, node, distance FROM dist
"""

ROUTES_TO_HUB = f"""
WITH RECURSIVE {_HUB.strip()}, {_HUB_AS_TARGET.strip()}, {_WEIGHTED.strip()},
{_ROUTES.strip()}
SELECT node, distance, array_to_string(path, '->') AS path, hops FROM routes
"""

ROUTES_TO_EACH_TARGET = f"""
WITH RECURSIVE {_TARGETS.strip()}, {_WEIGHTED.strip()},
{_ROUTES.strip()}
SELECT target, node, distance, array_to_string(path, '->') AS path, hops FROM routes
"""

NEXT_HOPS_TO_HUB = f"""
WITH RECURSIVE {_HUB.strip()}, {_HUB_AS_TARGET.strip()}, {_WEIGHTED.strip()},
{_ROUTES.strip()}
SELECT node, path[2] AS next_hop, distance, hops FROM routes WHERE hops > 0
"""

ROUTE_LINES_TO_HUB = f"""
SELECT CAST(row_number() OVER (ORDER BY node) AS BIGINT) AS line_no,
       CAST(node AS VARCHAR) || chr(9) || CAST(distance AS VARCHAR) || chr(9) || path AS line
FROM ({ROUTES_TO_HUB})
"""

# The latest measurement of every segment (as in LATEST_MEASUREMENT_PER_SEGMENT) plus
# the rows without a segment id, then distances to the hub of the whole feed.
DISTANCES_TO_HUB_FROM_SNAPSHOT = f"""
WITH RECURSIVE {_HUB.strip()}, {_HUB_AS_TARGET.strip()},
current_rows AS (
  SELECT src, dst, weight FROM road_edges
  WHERE edge_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY edge_id
    ORDER BY ingest_ts DESC, event_ts DESC, weight DESC NULLS LAST, src, dst) = 1
  UNION ALL
  SELECT src, dst, weight FROM road_edges WHERE edge_id IS NULL),
wedges AS (SELECT src, dst, min(weight) AS weight FROM current_rows
           WHERE weight IS NOT NULL GROUP BY src, dst),
{_DISTANCES.strip()}
SELECT node, distance FROM dist
"""

HOP_LEVELS_FROM_HUB = f"""
WITH RECURSIVE {_HUB.strip()},
levels(node, level) USING KEY (node) AS (
  SELECT node, CAST(0 AS BIGINT) FROM hub
  WHERE node IN (SELECT src FROM road_edges UNION SELECT dst FROM road_edges)
  UNION
  SELECT c.node, c.level FROM (
    SELECT e.dst AS node, min(l.level + 1) AS level
    FROM levels l JOIN road_edges e ON e.src = l.node GROUP BY e.dst) c
  LEFT JOIN recurring.levels r ON r.node = c.node
  WHERE r.node IS NULL OR c.level < r.level)
SELECT node, level FROM levels
"""

# Smallest-label propagation over undirected links; a label only ever decreases.
_COMPONENT_LABELS = """
labels(node, label) USING KEY (node) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT c.node, c.label FROM (
    SELECT k.v AS node, min(l.label) AS label
    FROM labels l JOIN links k ON k.u = l.node GROUP BY k.v) c
  JOIN recurring.labels r ON r.node = c.node
  WHERE c.label < r.label)
"""

COMPONENTS_OF_FEED_GRAPH = f"""
WITH RECURSIVE
nodes AS (SELECT src AS node FROM road_edges UNION SELECT dst FROM road_edges),
links AS (SELECT src AS u, dst AS v FROM road_edges WHERE src <> dst
          UNION SELECT dst, src FROM road_edges WHERE src <> dst),
{_COMPONENT_LABELS.strip()}
SELECT node, label AS component_id,
       CAST(count(*) OVER (PARTITION BY label) AS BIGINT) AS component_size
FROM labels
"""

INCOMING_EDGE_LISTS = """
SELECT dst AS node,
       list({'src': src, 'weight': weight} ORDER BY src, weight) AS in_edges,
       CAST(count(*) AS BIGINT) AS in_degree
FROM road_edges WHERE weight IS NOT NULL GROUP BY dst
"""

NEAR_DUPLICATE_BASKET_CLUSTERS = f"""
WITH RECURSIVE {_BASKET_TOKENS.strip()},
{_PAIR_OVERLAPS.strip()},
pairs AS (SELECT id_a, id_b FROM scored WHERE 5 * o >= 4 * u),
nodes AS (SELECT id_a AS node FROM pairs UNION SELECT id_b FROM pairs),
links AS (SELECT id_a AS u, id_b AS v FROM pairs UNION SELECT id_b, id_a FROM pairs),
{_COMPONENT_LABELS.strip()}
SELECT node AS record_id, label AS cluster_id,
       CAST(count(*) OVER (PARTITION BY label) AS BIGINT) AS cluster_size
FROM labels
"""

# Bellman-Ford cut off after |V| steps: without a negative cycle every improvement
# happens within |V| - 1 steps, so a target whose routes still improve at step |V| has a
# negative-weight cycle on some route to it.
NEGATIVE_CYCLES_PER_TARGET = f"""
WITH RECURSIVE {_TARGETS.strip()}, {_WEIGHTED.strip()},
nv AS (SELECT count(*) AS n FROM (SELECT src AS v FROM wedges UNION SELECT dst FROM wedges)),
dist(target, node, distance, step) USING KEY (target, node) AS (
  SELECT target, target, CAST(0.0 AS DOUBLE), CAST(0 AS BIGINT) FROM targets
  WHERE target IN (SELECT src FROM wedges UNION SELECT dst FROM wedges)
  UNION
  SELECT c.target, c.node, c.distance, c.step FROM (
    SELECT d.target, e.src AS node, min(d.distance + e.weight) AS distance, max(d.step) + 1 AS step
    FROM dist d JOIN wedges e ON e.dst = d.node
    WHERE d.step < (SELECT n FROM nv)
    GROUP BY d.target, e.src) c
  LEFT JOIN recurring.dist r ON r.target = c.target AND r.node = c.node
  WHERE r.node IS NULL OR c.distance < r.distance)
SELECT t.target,
       coalesce(max(d.step) >= (SELECT n FROM nv), false) AS has_negative_cycle,
       t.target IN (SELECT src FROM road_edges UNION SELECT dst FROM road_edges) AS in_graph
FROM targets t LEFT JOIN dist d ON d.target = t.target
GROUP BY t.target
"""

ROUTES_FROM_LINES_TO_TOP_DESTINATION = f"""
WITH RECURSIVE {_EDGE_FIELDS.strip()},
hub AS (SELECT dst AS node FROM edges GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 1),
{_HUB_AS_TARGET.strip()},
wedges AS (SELECT src, dst, min(weight) AS weight FROM edges
           WHERE weight IS NOT NULL GROUP BY src, dst),
{_ROUTES.strip()}
SELECT node, distance, array_to_string(path, '->') AS path FROM routes
"""

# Reachability reads only the two endpoint fields: a line is an edge when it has at
# least three fields and fields 2 and 3 are integers, whatever else it holds.
COUNT_REACHABLE_FROM_LINES = r"""
WITH RECURSIVE
parsed AS (
  SELECT f FROM (
    SELECT CASE WHEN trim(line, E' \t\r\n\x0B\f') = '' THEN CAST([] AS VARCHAR[])
                ELSE regexp_split_to_array(trim(regexp_replace(line, '[ \t\r\n\x0B\f]+', ' ', 'g')), ' ')
           END AS f
    FROM edge_lines)
  WHERE len(f) >= 3
    AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL),
edges AS (SELECT CAST(f[2] AS BIGINT) AS src, CAST(f[3] AS BIGINT) AS dst FROM parsed),
hub AS (SELECT dst AS node FROM edges GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 1),
reached(node) AS (
  SELECT node FROM hub
  UNION
  SELECT e.dst FROM reached r JOIN edges e ON e.src = r.node)
SELECT CAST(count(*) AS BIGINT) AS reachable_count
FROM reached WHERE node <> (SELECT node FROM hub)
"""

#: Reference SQL by query name.
# Tokens that are together in at least five baskets.
FREQUENT_TOKEN_PAIRS = f"""
WITH {_BASKET_TOKENS}
SELECT p.token_a, p.token_b, p.pair_count, x.freq AS freq_a, y.freq AS freq_b
FROM (SELECT a.token AS token_a, b.token AS token_b, count(*) AS pair_count
      FROM basket_tokens a JOIN basket_tokens b ON a.record_id = b.record_id AND a.token < b.token
      GROUP BY a.token, b.token HAVING count(*) >= 5) p
JOIN freq x ON x.token = p.token_a JOIN freq y ON y.token = p.token_b
"""

# Every route to the hub counts once at each node of its path; the hub's own route counts nowhere.
ROUTE_LOAD_PER_NODE = f"""
SELECT node, count(*) - max(CAST(is_hub AS INT)) AS route_count
FROM (SELECT CAST(unnest(string_split(path, '->')) AS BIGINT) AS node FROM ({ROUTES_TO_HUB}))
JOIN (SELECT node, hops = 0 AS is_hub FROM ({ROUTES_TO_HUB})) USING (node)
GROUP BY node
"""

BY_QUERY = {
    "avg_incoming_weight": MEAN_INCOMING_WEIGHT,
    "avg_outgoing_weight": MEAN_OUTGOING_WEIGHT,
    "weight_partials": WEIGHT_PARTIALS_PER_BATCH,
    "merge_weight_partials": MERGED_INCOMING_TOTALS,
    "sort_by_avg_weight": NODES_RANKED_BY_OUTGOING_MEAN,
    "top_nodes_by_outgoing_average": TOP_100_NODES_BY_OUTGOING_MEAN,
    "node_degree_summary": NODE_DEGREES,
    "edge_feed_quality_report": FEED_QUALITY_PER_BATCH,
    "graph_vertices": ALL_VERTICES,
    "latest_edge_snapshot": LATEST_MEASUREMENT_PER_SEGMENT,
    "upsert_node_weight_summary": INCOMING_SUMMARY_PER_NODE,
    "reachable_from": NODES_REACHABLE_FROM_HUB,
    "reachable_count": COUNT_REACHABLE_FROM_HUB,
    "nodes_reaching_target": NODES_REACHING_HUB,
    "reachable_counts_multi_source": COUNT_REACHABLE_PER_SOURCE,
    "clean_basket_sets": BASKET_CLEAN_SETS,
    "token_frequencies": BASKET_TOKEN_FREQUENCIES,
    "token_ranks": BASKET_TOKEN_RANKS,
    "order_tokens_by_rarity": BASKETS_IN_RARITY_ORDER,
    "record_prefixes": BASKET_PREFIXES_AT_HALF,
    "prefix_index": BASKET_PREFIX_POSTINGS_AT_HALF,
    "candidate_pairs": BASKET_PAIRS_SHARING_A_PREFIX_TOKEN,
    "prune_candidates": BASKET_PAIRS_PASSING_POSITION_FILTER,
    "inverted_index": BASKET_POSTING_LISTS,
    "jaccard_scores": REQUESTED_PAIR_SCORES,
    "set_similarity_join": BASKET_PAIRS_AT_HALF,
    "approx_set_similarity_join": BASKET_PAIRS_AT_FOUR_FIFTHS,
    "top_k_similar_baskets": TOP_5_PARTNERS_PER_BASKET,
    "similar_pair_counts_by_threshold": PAIR_COUNTS_PER_THRESHOLD,
    "similarity_join_new_batch": NEW_DAY_BASKET_PAIRS_AT_HALF,
    "approx_frequent_tokens": FREQUENT_BASKET_TOKENS,
    "write_node_averages": NODE_AVERAGE_LINES,
    "write_similar_pairs": SIMILAR_PAIR_LINES,
    "title_similarity_join_exact_words": TITLE_PAIRS_EXACT_WORDS,
    "read_edge_list": TYPED_EDGES_FROM_LINES,
    "quarantine_bad_edge_lines": UNREADABLE_EDGE_LINES,
    "incoming_average_job": MEAN_INCOMING_WEIGHT_FROM_LINES,
    "outgoing_average_ranked_job": RANKED_OUTGOING_MEAN_FROM_LINES,
    "read_set_records": TYPED_RECORDS_FROM_LINES,
    "quarantine_bad_set_lines": UNREADABLE_SET_LINES,
    "set_similarity_join_job": RECORD_PAIRS_FROM_LINES_AT_HALF,
    "load_edge_files_incremental": TYPED_EDGES_FROM_LINES,
    "load_set_files_incremental": TYPED_RECORDS_FROM_LINES,
    "shortest_distances_to": DISTANCES_TO_HUB,
    "shortest_distances_multi_target": DISTANCES_TO_EACH_TARGET,
    "shortest_paths_to": ROUTES_TO_HUB,
    "shortest_paths_multi_target": ROUTES_TO_EACH_TARGET,
    "next_hop_table": NEXT_HOPS_TO_HUB,
    "write_shortest_paths": ROUTE_LINES_TO_HUB,
    "shortest_distances_from_snapshot": DISTANCES_TO_HUB_FROM_SNAPSHOT,
    "breadth_first_levels": HOP_LEVELS_FROM_HUB,
    "weakly_connected_components": COMPONENTS_OF_FEED_GRAPH,
    "reverse_adjacency": INCOMING_EDGE_LISTS,
    "near_duplicate_clusters": NEAR_DUPLICATE_BASKET_CLUSTERS,
    "shortest_paths_to_target_job": ROUTES_FROM_LINES_TO_TOP_DESTINATION,
    "reachable_count_job": COUNT_REACHABLE_FROM_LINES,
    "frequent_token_pairs": FREQUENT_TOKEN_PAIRS,
    "route_load_by_node": ROUTE_LOAD_PER_NODE,
    "negative_cycle_check": NEGATIVE_CYCLES_PER_TARGET,
}

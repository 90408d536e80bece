"""Common table expressions (CTEs) shared by the DuckDB reference queries.

``rated`` always names the ratings being modelled and ``catalogue`` the movie catalogue, so downstream
fragments work with any definition of the upstream CTEs.
"""

IS_ON_SCALE = "rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)"
IS_VALID = f"user_id IS NOT NULL AND movie_id IS NOT NULL AND {IS_ON_SCALE}"
IS_TIMELY = "epoch_us(arrived_at) - ts::HUGEINT * 1000000 BETWEEN 0 AND 604800000000"

LATEST_VALID = f"""
    WHERE {IS_VALID}
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1
"""

CURRENT_RATINGS = (
    f"rated AS (SELECT user_id, movie_id, rating, ts FROM ratings {LATEST_VALID})"
)

COMBINED_RATINGS = f"""
rated AS (
    SELECT user_id, movie_id, rating, ts FROM (FROM ratings UNION ALL BY NAME FROM new_ratings) {LATEST_VALID}
)"""

HOLDOUT = f"""
split AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, movie_id DESC)
                        <= count(*) OVER (PARTITION BY user_id) // 5
                   THEN 'test' ELSE 'train' END AS split_name
    FROM (SELECT user_id, movie_id, rating, ts FROM ratings {LATEST_VALID})
),
rated AS (SELECT user_id, movie_id, rating, ts FROM split WHERE split_name = 'train'),
held_out AS (SELECT user_id, movie_id, rating FROM split WHERE split_name = 'test')"""

CENTRED = """
means AS (SELECT user_id, count(*) AS n_ratings, sum(rating) / count(*) AS mean_rating FROM rated GROUP BY user_id),
centred AS (
    SELECT user_id, movie_id, rating, rating - mean_rating AS d, 100 * (rating - mean_rating) / mean_rating AS pct
    FROM rated JOIN means USING (user_id)
)"""

COSINE = "round(coalesce(sum(a.d * b.d) / nullif(sqrt(sum(a.d * a.d)) * sqrt(sum(b.d * b.d)), 0), 0), 9)"

SIMILARITIES = f"""
similarities AS (
    SELECT a.user_id, b.user_id AS other_id, count(*) AS n_common, {COSINE} AS similarity
    FROM centred a JOIN centred b ON a.movie_id = b.movie_id AND a.user_id <> b.user_id
    GROUP BY a.user_id, b.user_id
)"""

NEIGHBOURS = f"""{SIMILARITIES},
ranked_partners AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC)::INT AS rank,
           max(other_id) AS neighbour_id, similarity, arg_max(n_common, other_id) AS n_common
    FROM similarities WHERE similarity > 0 GROUP BY user_id, similarity
),
neighbours AS (FROM ranked_partners WHERE rank <= 10)"""

LIFTS = """
lifts AS (
    SELECT n.user_id, c.movie_id, avg(c.pct) AS raw_lift, round(avg(c.pct), 9) AS lift, count(*) AS n_neighbours
    FROM neighbours n JOIN centred c ON c.user_id = n.neighbour_id GROUP BY n.user_id, c.movie_id
),
neighbour_lists AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY lift DESC, movie_id)::INT AS rank,
           movie_id, lift, n_neighbours
    FROM lifts WHERE lift > 0 QUALIFY rank <= 20
)"""

NEIGHBOUR_LISTS = f"{NEIGHBOURS},{LIFTS}"

GENRE_ENTRIES = """
genre_lists AS (
    SELECT movie_id, CASE WHEN len(pieces) > 0 THEN pieces ELSE ['(no genres listed)'] END AS genre_list
    FROM (SELECT movie_id, [piece FOR piece IN string_split(genres, '|') IF piece <> ''] AS pieces FROM catalogue)
),
genre_entries AS (
    SELECT movie_id, generate_subscripts(genre_list, 1)::INT AS genre_no, unnest(genre_list) AS genre,
           len(genre_list)::INT AS n_genres
    FROM genre_lists
),
distinct_genres AS (SELECT DISTINCT movie_id, genre FROM genre_entries)"""

CATALOGUE = f"catalogue AS (FROM movies), {GENRE_ENTRIES}"

PROFILES = """
histories AS (
    SELECT user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY movie_id)::INT AS rank, rating, pct
    FROM centred JOIN catalogue USING (movie_id)
),
profiles AS (FROM histories WHERE rank <= 30),
affinities AS (
    SELECT user_id, genre, avg(pct) AS affinity, count(*) AS n_entries
    FROM profiles JOIN genre_entries USING (movie_id) GROUP BY user_id, genre
)"""

# RAW_SCORE aggregates over a movie's genre entries and is scaled by 1e9; SCORE rescales and rounds it to 3 decimals.
RAW_SCORE = """
    round(1e9 * any_value(mean_rating)
          * sum(coalesce(100 + CASE WHEN affinity < 0 THEN penalty ELSE bonus END * affinity, unseen_term))
          / (100 * count(*)))
"""
SCORE = f"ceil({RAW_SCORE} / 1e6 - 0.5) / 1000"

# Scores the distinct (user_id, movie_id) pairs in a table named ``asked``.
SCORES = f"""
scores AS (
    SELECT user_id, movie_id, count(*)::INT AS n_genres, count(affinity)::INT AS n_matched, {SCORE} AS score,
           ceil({RAW_SCORE} / 5e8 - 0.5) / 2 AS stars
    FROM (SELECT DISTINCT user_id, movie_id, 1.5e0 AS penalty, 1e0 AS bonus, 0 AS unseen_term FROM asked)
    JOIN means USING (user_id) JOIN genre_entries USING (movie_id) LEFT JOIN affinities USING (user_id, genre)
    GROUP BY user_id, movie_id
)"""

GENRE_MODEL = f"{CENTRED}, {CATALOGUE}, {PROFILES}"

RANKED_SCORES = f"""{SCORES},
recommended AS (
    SELECT user_id, movie_id, title, score,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS rank
    FROM scores JOIN catalogue USING (movie_id)
)"""

UNRATED = f"""{GENRE_MODEL}, {NEIGHBOUR_LISTS},
asked AS (FROM neighbour_lists ANTI JOIN rated USING (user_id, movie_id)), {RANKED_SCORES}"""

MOVIE_STATS = """
movie_stats AS (
    SELECT movie_id, title, count(rating) AS n_ratings, avg(rating) AS mean_rating, median(rating) AS median_rating,
           round(avg(pct), 9) AS lift
    FROM movies LEFT JOIN centred USING (movie_id) GROUP BY movie_id, title
),
well_liked AS (FROM movie_stats WHERE n_ratings >= 10 AND lift > 0)"""

ERROR_SUMMARY = """
    count(rmse) AS n_users, avg(rmse) AS mean_rmse, median(rmse) AS median_rmse,
    avg(mape) AS mean_mape, median(mape) AS median_mape
"""

CLEANED_LINE = r"regexp_replace(regexp_replace(line_text, '^\x{FEFF}', ''), '\r$', '')"

PARSED_RATINGS = rf"""
rating_fields AS (
    SELECT line_id, file_name, {CLEANED_LINE} AS line, [trim(piece, ' ') FOR piece IN string_split({CLEANED_LINE}, ',')] AS f
    FROM rating_lines
),
parsed_ratings AS (
    SELECT line_id, file_name,
           CASE WHEN trim(line, ' ') = '' OR line = 'userId,movieId,rating,timestamp' THEN 'skipped'
                WHEN len(f) <> 4 THEN 'bad_shape'
                WHEN NOT regexp_full_match(f[1], '[0-9]{{1,18}}') THEN 'bad_id'
                WHEN NOT regexp_full_match(f[2], '[0-9]{{1,18}}') THEN 'bad_id'
                WHEN NOT regexp_full_match(f[3], '[0-9]{{1,18}}(\.[0-9]+)?') THEN 'bad_rating'
                WHEN 2 * TRY_CAST(f[3] AS DOUBLE) NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10) THEN 'bad_rating'
                WHEN NOT regexp_full_match(f[4], '[0-9]{{0,18}}') THEN 'bad_ts'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN f[1]::BIGINT END AS user_id,
           CASE WHEN status = 'ok' THEN f[2]::BIGINT END AS movie_id,
           CASE WHEN status = 'ok' THEN f[3]::DOUBLE END AS rating,
           CASE WHEN status = 'ok' THEN TRY_CAST(f[4] AS BIGINT) END AS ts
    FROM rating_fields
)"""

CSV_FIELD = '("(?:[^"]|"")*"|[^",]*)'

PARSED_MOVIES = f"""
movie_records AS (
    SELECT line_id, line, regexp_full_match(line, '{CSV_FIELD},{CSV_FIELD},{CSV_FIELD}') AS has_shape,
           regexp_extract(line, '^{CSV_FIELD},{CSV_FIELD},{CSV_FIELD}$', ['a', 'b', 'c']) AS raw
    FROM (SELECT line_id, {CLEANED_LINE} AS line FROM movie_lines)
    WHERE trim(line, ' ') <> '' AND line <> 'movieId,title,genres'
),
parsed_movies AS (
    SELECT line_id,
           CASE WHEN NOT has_shape THEN 'bad_shape' WHEN NOT regexp_full_match(f[1], '[0-9]{{1,18}}') THEN 'bad_id'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN f[1]::BIGINT END AS movie_id,
           CASE WHEN status = 'ok' THEN nullif(f[2], '') END AS title,
           CASE WHEN status = 'ok' THEN nullif(f[3], '') END AS genres
    FROM (
        SELECT *, [CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END
                   FOR x IN [raw.a, raw.b, raw.c]] AS f
        FROM movie_records
    )
),
delivered AS (
    SELECT movie_id, title, genres FROM parsed_movies WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC) = 1
)"""

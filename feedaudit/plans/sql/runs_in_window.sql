-- uses: feed_runs
SELECT * EXCLUDE (finished_at, selected) FROM feed_runs WHERE selected

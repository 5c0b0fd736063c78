-- uses: replayed_findings
SELECT * EXCLUDE (awaited) FROM replayed_findings WHERE awaited = 'nothing'

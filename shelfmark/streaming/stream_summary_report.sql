-- The streamed report ends up equal to the one over the whole tables.
-- uses: summary_report
SELECT * FROM summary_report

-- How often each script source was loaded, copies included.
-- uses: sources, page_rows
SELECT src, count(*) AS n_loads FROM sources JOIN page_rows USING (response_id) WHERE src <> '' GROUP BY src

-- uses: tech_profile
SELECT response_id, domain, n_technologies FROM tech_profile

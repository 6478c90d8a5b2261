-- uses: tech_profile
SELECT response_id, domain, technologies FROM tech_profile

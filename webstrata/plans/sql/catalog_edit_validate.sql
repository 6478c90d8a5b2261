-- uses: judged_edits
SELECT edit_id, verdict, if(verdict = 'ok', op, NULL) AS op, if(verdict = 'ok', sig_id, NULL) AS sig_id
FROM judged_edits

-- uses: assessed_redemptions
SELECT * EXCLUDE (landed, failures) FROM assessed_redemptions

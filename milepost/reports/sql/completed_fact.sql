-- uses: member_redemption_fact
SELECT * FROM member_redemption_fact WHERE redemption_status = 'COMPLETED'

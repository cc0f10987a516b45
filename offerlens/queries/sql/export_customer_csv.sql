-- uses: customer_features
SELECT * REPLACE (make_date(became_member_on::INTEGER, 1, 1) AS became_member_on) FROM customer_features

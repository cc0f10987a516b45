-- uses: person_totals
SELECT person, total_amount, transactions_num FROM person_totals

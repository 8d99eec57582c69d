-- uses: fixtures
SELECT * FROM prices

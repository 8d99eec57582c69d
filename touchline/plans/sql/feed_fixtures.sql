-- uses: fixtures
SELECT * FROM fixtures

-- Every listed page.
SELECT * FROM listed_pages

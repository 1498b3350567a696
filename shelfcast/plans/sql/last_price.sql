SELECT * FROM logged_prices

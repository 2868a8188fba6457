"""Historical analysis of prices, markets and crop profitability."""

SELECT * FROM mall_customers

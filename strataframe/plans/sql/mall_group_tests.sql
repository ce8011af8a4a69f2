${customer_group_tests}

-- Sales count and revenue per sales department of the published warehouse.
SELECT e.sales_person_department, count(*)::BIGINT AS order_count,
       sum(f.sale_price)::DECIMAL(20,2) AS total_revenue
FROM wh_sales f JOIN wh_employee e ON e.employee_id = f.employee_id
GROUP BY e.sales_person_department
ORDER BY total_revenue DESC

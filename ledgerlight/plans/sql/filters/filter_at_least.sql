SELECT payment_id,
       if(amount >= 10000, 1, 0) + if(payment_type = 'SWIFT', 1, 0)
           + if(list_contains(tags, 'high_risk'), 1, 0) + if(status = 'rejected', 1, 0) AS matched
FROM payments
WHERE matched >= 2

-- Weigh each applicant so that rare defaults count as much in training as repaid loans.
SELECT sk_id_curr, target, n_all / (2 * n_class) AS balanced_weight,
       if(target = 1, (n_all - n_class) / n_class, 1) AS positive_weight
FROM (SELECT *, count(*) OVER () AS n_all, count(*) OVER (PARTITION BY target) AS n_class FROM application_train)
